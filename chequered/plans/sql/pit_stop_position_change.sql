-- Position on the lap before each pit stop and on the out-lap after it.
WITH stops AS (
  SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop) = 1
), laps AS (
  SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap) = 1
)
SELECT CAST(s.raceId AS BIGINT) AS race_id, CAST(s.driverId AS BIGINT) AS driver_id, s.stop,
       CAST(s.lap AS INTEGER) AS lap, CAST(s.milliseconds AS INTEGER) AS milliseconds,
       CAST(b.position AS INTEGER) AS position_before, CAST(a.position AS INTEGER) AS position_after,
       CAST(b.position - a.position AS INTEGER) AS places_change
FROM stops s
LEFT JOIN laps b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
LEFT JOIN laps a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap + 1
