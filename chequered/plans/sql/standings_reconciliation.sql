-- Per season: points and wins of the wide table against both standings.
WITH wide AS (
  SELECT ra.year AS race_year,
         d.name.forename || ' ' || d.name.surname AS driver_name,
         d.nationality AS driver_nationality, t.name AS team, r.points, r.position
  FROM results r
  JOIN races ra ON r.raceId = ra.raceId
  JOIN circuits c ON ra.circuitId = c.circuitId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN constructors t ON r.constructorId = t.constructorId
), drivers_t AS (
  SELECT race_year, sum(points) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins
  FROM wide GROUP BY race_year, driver_name, driver_nationality, team
), teams_t AS (
  SELECT race_year, sum(points) AS total_points,
         count(CASE WHEN position = 1 THEN 1 END) AS wins
  FROM wide GROUP BY race_year, team
), s AS (
  SELECT race_year, CAST(coalesce(sum(points), 0) AS DOUBLE) AS source_points,
         CAST(count(CASE WHEN position = 1 THEN 1 END) AS BIGINT) AS source_wins
  FROM wide GROUP BY race_year
), dd AS (
  SELECT race_year, CAST(coalesce(sum(total_points), 0) AS DOUBLE) AS driver_points,
         CAST(coalesce(sum(wins), 0) AS BIGINT) AS driver_wins
  FROM drivers_t GROUP BY race_year
), tt AS (
  SELECT race_year, CAST(coalesce(sum(total_points), 0) AS DOUBLE) AS team_points,
         CAST(coalesce(sum(wins), 0) AS BIGINT) AS team_wins
  FROM teams_t GROUP BY race_year
)
SELECT CAST(s.race_year AS INTEGER) AS race_year, s.source_points,
       coalesce(dd.driver_points, 0.0) AS driver_points,
       coalesce(tt.team_points, 0.0) AS team_points,
       s.source_wins, CAST(coalesce(dd.driver_wins, 0) AS BIGINT) AS driver_wins,
       CAST(coalesce(tt.team_wins, 0) AS BIGINT) AS team_wins,
       (abs(s.source_points - coalesce(dd.driver_points, 0.0)) <= 1e-6
        AND abs(s.source_points - coalesce(tt.team_points, 0.0)) <= 1e-6
        AND s.source_wins = coalesce(dd.driver_wins, 0)
        AND s.source_wins = coalesce(tt.team_wins, 0)) AS consistent
FROM s LEFT JOIN dd ON s.race_year = dd.race_year LEFT JOIN tt ON s.race_year = tt.race_year
