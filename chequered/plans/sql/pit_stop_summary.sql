-- Stops, total and longest stop time and last stop lap per driver and race.
WITH stops AS (
  SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop) = 1
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
       CAST(count(DISTINCT stop) AS BIGINT) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       CAST(max(milliseconds) AS INTEGER) AS longest_ms,
       CAST(max(lap) AS INTEGER) AS last_stop_lap
FROM stops
GROUP BY raceId, driverId
