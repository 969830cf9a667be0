-- Undercut attempts: a car pits at the end of lap L, the car one place ahead at
-- the end of lap L-1 pits within the next five laps (first such stop, lap M),
-- and both cars' positions at the end of lap M+1 decide whether it worked.
WITH laps AS (
  SELECT raceId, driverId, lap, position FROM lap_times
  WHERE position IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap) = 1
), stops AS (
  SELECT DISTINCT raceId, driverId, lap FROM (
    SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop) = 1)
), attempts AS (
  SELECT s.raceId, s.driverId AS driver_id, s.lap AS stop_lap, r.driverId AS rival_id
  FROM stops s
  JOIN laps b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
  JOIN laps r ON r.raceId = s.raceId AND r.lap = s.lap - 1 AND r.position = b.position - 1
), answered AS (
  SELECT a.raceId, a.driver_id, a.stop_lap, a.rival_id, min(rs.lap) AS rival_stop_lap
  FROM attempts a
  JOIN stops rs ON rs.raceId = a.raceId AND rs.driverId = a.rival_id
                AND rs.lap > a.stop_lap AND rs.lap <= a.stop_lap + 5
  GROUP BY ALL
)
SELECT CAST(x.raceId AS BIGINT) AS race_id, CAST(x.driver_id AS BIGINT) AS driver_id,
       CAST(x.stop_lap AS INTEGER) AS stop_lap, CAST(x.rival_id AS BIGINT) AS rival_id,
       CAST(x.rival_stop_lap AS INTEGER) AS rival_stop_lap,
       CAST(pa.position AS INTEGER) AS position_after,
       CAST(ra.position AS INTEGER) AS rival_position_after,
       pa.position < ra.position AS succeeded
FROM answered x
LEFT JOIN laps pa ON pa.raceId = x.raceId AND pa.driverId = x.driver_id AND pa.lap = x.rival_stop_lap + 1
LEFT JOIN laps ra ON ra.raceId = x.raceId AND ra.driverId = x.rival_id AND ra.lap = x.rival_stop_lap + 1
