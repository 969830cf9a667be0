-- Laps led per driver and race, and over the driver's season.
WITH led AS (
  SELECT raceId, driverId, count(DISTINCT lap) AS laps_led
  FROM lap_times WHERE position = 1
  GROUP BY raceId, driverId
), y AS (
  SELECT led.*, ra.year AS race_year FROM led LEFT JOIN races ra ON led.raceId = ra.raceId
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
       CAST(race_year AS INTEGER) AS race_year, CAST(laps_led AS BIGINT) AS laps_led,
       CAST(CASE WHEN race_year IS NULL THEN laps_led
                 ELSE sum(laps_led) OVER (PARTITION BY race_year, driverId) END AS BIGINT)
         AS season_laps_led
FROM y
