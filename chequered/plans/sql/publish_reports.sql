-- Row counts of the three presentation tables.
WITH wide AS (
  SELECT ra.year AS race_year,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.nationality AS driver_nationality, t.name AS team
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors t ON r.constructorId = t.constructorId
)
SELECT 'race_results' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM wide
UNION ALL
SELECT 'driver_standings', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT race_year, driver_name, driver_nationality, team FROM wide)
UNION ALL
SELECT 'constructor_standings', CAST(count(*) AS BIGINT) FROM (
  SELECT DISTINCT race_year, team FROM wide)
