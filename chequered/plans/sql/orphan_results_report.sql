-- Results rows whose race, race circuit, driver or team is missing.
SELECT 'race' AS "check", CAST(count(*) AS BIGINT) AS orphan_rows FROM results r
WHERE NOT EXISTS (SELECT 1 FROM races ra WHERE ra.raceId = r.raceId)
UNION ALL
SELECT 'circuit', CAST(count(*) AS BIGINT) FROM results r JOIN races ra ON r.raceId = ra.raceId
WHERE NOT EXISTS (SELECT 1 FROM circuits c WHERE c.circuitId = ra.circuitId)
UNION ALL
SELECT 'driver', CAST(count(*) AS BIGINT) FROM results r
WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driverId)
UNION ALL
SELECT 'team', CAST(count(*) AS BIGINT) FROM results r
WHERE NOT EXISTS (SELECT 1 FROM constructors t WHERE t.constructorId = r.constructorId)
