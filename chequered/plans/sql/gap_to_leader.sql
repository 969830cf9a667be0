-- Cumulative race time per car after each lap (while all laps so far are
-- present and timed) and the gap to the least cumulative time on that lap.
WITH laps AS (
  SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap) = 1
), cumulative AS (
  SELECT raceId, driverId, lap,
         CASE WHEN count(milliseconds) OVER w = lap
              THEN sum(CAST(milliseconds AS BIGINT)) OVER w END AS cumulative_ms
  FROM laps
  WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
       CAST(lap AS INTEGER) AS lap, CAST(cumulative_ms AS BIGINT) AS cumulative_ms,
       CAST(cumulative_ms - min(cumulative_ms) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms
FROM cumulative
