-- One race's rows of the wide table (2020, 'Estrava Grand Prix') without the
-- run timestamp, in classification order.
SELECT * FROM (
  SELECT CAST(ra.year AS INTEGER) AS race_year, ra.name AS race_name,
         CASE WHEN ra.date IS NOT NULL AND regexp_full_match(ra.time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(strftime(ra.date, '%Y-%m-%d') || ' ' || ra.time, '%Y-%m-%d %H:%M:%S')
         END AS race_date,
         c.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         CAST(d.number AS INTEGER) AS driver_number, d.nationality AS driver_nationality,
         t.name AS team, CAST(r.grid AS INTEGER) AS grid,
         CAST(r.fastestLap AS INTEGER) AS fastest_lap, r.time AS race_time,
         CAST(r.points AS FLOAT) AS points, CAST(r.position AS INTEGER) AS position
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors t ON r.constructorId = t.constructorId
) WHERE race_year = 2020 AND race_name = 'Estrava Grand Prix'
ORDER BY points DESC NULLS LAST, position ASC NULLS LAST, driver_name ASC NULLS LAST
