-- Points, wins and distinct drivers per season and driver nationality.
WITH wide AS (
  SELECT ra.year AS race_year,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.nationality AS driver_nationality, r.points, r.position
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors t ON r.constructorId = t.constructorId
)
SELECT CAST(race_year AS INTEGER) AS race_year, driver_nationality,
       CAST(sum(points) AS DOUBLE) AS total_points,
       CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins,
       CAST(count(DISTINCT driver_name) AS BIGINT) AS drivers
FROM wide
GROUP BY race_year, driver_nationality
