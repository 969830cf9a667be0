-- Each team's share of the season's points in the team standings.
WITH wide AS (
  SELECT ra.year AS race_year, t.name AS team, r.points
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors t ON r.constructorId = t.constructorId
), totals AS (
  SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points
  FROM wide GROUP BY race_year, team
)
SELECT CAST(race_year AS INTEGER) AS race_year, team, total_points,
       CASE WHEN total_points IS NOT NULL
                 AND sum(total_points) OVER (PARTITION BY race_year) <> 0
            THEN total_points / sum(total_points) OVER (PARTITION BY race_year) END AS share
FROM totals
