-- Season team standings from the wide results table, ranked by points then wins.
WITH wide AS (
  SELECT ra.year AS race_year, t.name AS team, r.points, r.position
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors t ON r.constructorId = t.constructorId
), totals AS (
  SELECT race_year, team,
         CAST(sum(points) AS DOUBLE) AS total_points,
         CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS wins
  FROM wide
  GROUP BY race_year, team
)
SELECT CAST(race_year AS INTEGER) AS race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM totals
