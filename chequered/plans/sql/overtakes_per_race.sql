-- Pairs of cars that change order between two laps, the car passed not having stopped.
WITH laps AS (
  SELECT DISTINCT raceId, driverId, lap, position FROM lap_times
), steps AS (
  SELECT b.raceId, b.driverId, b.lap, a.position AS before, b.position AS after,
         EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = b.raceId AND p.driverId = b.driverId
                 AND (p.lap = b.lap OR p.lap = b.lap - 1)) AS stopped
  FROM laps a JOIN laps b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap = a.lap + 1
  WHERE a.position IS NOT NULL AND b.position IS NOT NULL
), passes AS (
  SELECT x.raceId, count(*) AS n
  FROM steps x JOIN steps y ON x.raceId = y.raceId AND x.lap = y.lap
  WHERE x.before > y.before AND x.after < y.after AND NOT y.stopped
  GROUP BY x.raceId
), per_race AS (
  SELECT l.raceId AS race_id, ra.circuitId AS circuit_id, coalesce(p.n, 0) AS overtakes,
         l.raceId IN (SELECT raceId FROM pit_stops WHERE raceId IS NOT NULL) AS stops_recorded
  FROM (SELECT DISTINCT raceId FROM laps) l
  LEFT JOIN races ra ON l.raceId = ra.raceId LEFT JOIN passes p ON l.raceId = p.raceId
)
SELECT *, CASE WHEN circuit_id IS NOT NULL
               THEN avg(overtakes) OVER (PARTITION BY circuit_id, stops_recorded) END AS circuit_mean
FROM per_race
