-- Places won and lost between consecutive laps, and net change first to last lap.
WITH laps AS (
  SELECT * FROM lap_times
  WHERE position IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap) = 1
), paired AS (
  SELECT raceId, driverId, lap, position,
         CASE WHEN lag(lap) OVER w = lap - 1 THEN lag(position) OVER w - position END AS gain
  FROM laps
  WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
       CAST(coalesce(sum(greatest(gain, 0)), 0) AS BIGINT) AS places_won,
       CAST(coalesce(sum(greatest(-gain, 0)), 0) AS BIGINT) AS places_lost,
       CAST(arg_min(position, lap) - arg_max(position, lap) AS INTEGER) AS net_change
FROM paired
GROUP BY raceId, driverId
