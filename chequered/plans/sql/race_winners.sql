-- Classified winners of every known race, one row per (race, driver).
SELECT CAST(r.raceId AS BIGINT) AS race_id, CAST(ra.year AS INTEGER) AS race_year,
       ra.name AS race_name, CAST(r.driverId AS BIGINT) AS driver_id,
       CAST(min(r.constructorId) AS BIGINT) AS constructor_id,
       CAST(min(r.points) AS FLOAT) AS points
FROM results r
JOIN races ra ON r.raceId = ra.raceId
WHERE r.position = 1
GROUP BY r.raceId, ra.year, ra.name, r.driverId
