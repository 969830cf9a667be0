-- Driver seasons with results for two or more teams.
SELECT CAST(ra.year AS INTEGER) AS race_year, CAST(r.driverId AS BIGINT) AS driver_id,
       CAST(count(DISTINCT r.constructorId) AS BIGINT) AS teams,
       CAST(count(DISTINCT r.raceId) AS BIGINT) AS races
FROM results r JOIN races ra ON r.raceId = ra.raceId
WHERE r.constructorId IS NOT NULL
GROUP BY ra.year, r.driverId
HAVING count(DISTINCT r.constructorId) >= 2
