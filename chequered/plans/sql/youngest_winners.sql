-- Each season's youngest race winner(s), age in days on race day.
WITH w AS (
  SELECT ra.year AS race_year, r.raceId AS race_id, r.driverId AS driver_id,
         CAST(ra.date - d.dob AS INTEGER) AS age_days
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN drivers d ON r.driverId = d.driverId
  WHERE r.position = 1 AND ra.date IS NOT NULL AND d.dob IS NOT NULL
)
SELECT DISTINCT CAST(race_year AS INTEGER) AS race_year, CAST(race_id AS BIGINT) AS race_id,
       CAST(driver_id AS BIGINT) AS driver_id, age_days
FROM w
WHERE age_days = (SELECT min(w2.age_days) FROM w w2 WHERE w2.race_year = w.race_year)
