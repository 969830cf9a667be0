-- Races with a pole sitter per season and how many the pole sitter won.
WITH poles AS (
  SELECT DISTINCT q.raceId, q.driverId FROM qualifying q
  JOIN races ra ON q.raceId = ra.raceId WHERE q.position = 1
), wins AS (
  SELECT DISTINCT raceId, driverId FROM results WHERE position = 1
), per_race AS (
  SELECT p.raceId, max(CASE WHEN w.raceId IS NOT NULL THEN 1 ELSE 0 END) AS pole_won
  FROM poles p LEFT JOIN wins w ON p.raceId = w.raceId AND p.driverId = w.driverId
  GROUP BY p.raceId
)
SELECT CAST(ra.year AS INTEGER) AS race_year, CAST(count(*) AS BIGINT) AS races_with_pole,
       CAST(sum(pole_won) AS BIGINT) AS pole_wins,
       CAST(sum(pole_won) AS DOUBLE) / count(*) AS conversion
FROM per_race pr JOIN races ra ON pr.raceId = ra.raceId
GROUP BY ra.year
