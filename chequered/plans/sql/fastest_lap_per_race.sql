-- Fastest timed lap(s) of every race.
WITH laps AS (
  SELECT DISTINCT raceId, driverId, lap, milliseconds
  FROM lap_times WHERE milliseconds IS NOT NULL
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
       CAST(lap AS INTEGER) AS lap, CAST(milliseconds AS INTEGER) AS milliseconds
FROM laps
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY raceId)
