-- Laps, timed laps and best, mean and total lap time per driver and race.
WITH laps AS (
  SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap) = 1
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
       CAST(count(*) AS BIGINT) AS laps, CAST(count(milliseconds) AS BIGINT) AS timed_laps,
       CAST(min(milliseconds) AS INTEGER) AS best_ms, avg(milliseconds) AS mean_ms,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM laps
GROUP BY raceId, driverId
