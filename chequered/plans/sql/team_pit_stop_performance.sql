-- Pit-stop counts and times per team and season.
WITH stops AS (
  SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop) = 1
), entries AS (
  SELECT DISTINCT raceId, driverId, constructorId FROM results
)
SELECT CAST(ra.year AS INTEGER) AS race_year, CAST(e.constructorId AS BIGINT) AS constructor_id,
       CAST(count(*) AS BIGINT) AS stops, CAST(count(s.milliseconds) AS BIGINT) AS timed_stops,
       avg(s.milliseconds) AS avg_ms, CAST(min(s.milliseconds) AS INTEGER) AS best_ms
FROM stops s
JOIN entries e ON s.raceId = e.raceId AND s.driverId = e.driverId
JOIN races ra ON s.raceId = ra.raceId
GROUP BY ra.year, e.constructorId
