-- Career starts, points, wins, podiums and seasons per driver id.
WITH u AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId) = 1
), per_race AS (
  SELECT u.driverId, u.raceId, sum(u.points) AS pts,
         max(CASE WHEN u.position = 1 THEN 1 ELSE 0 END) AS won,
         max(CASE WHEN u.position BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS podium,
         max(ra.year) AS yr
  FROM u LEFT JOIN races ra ON u.raceId = ra.raceId
  GROUP BY u.driverId, u.raceId
)
SELECT CAST(driverId AS BIGINT) AS driver_id, CAST(count(*) AS BIGINT) AS starts,
       CAST(coalesce(sum(pts), 0) AS DOUBLE) AS points,
       CAST(sum(won) AS BIGINT) AS wins, CAST(sum(podium) AS BIGINT) AS podiums,
       CAST(min(yr) AS INTEGER) AS first_season, CAST(max(yr) AS INTEGER) AS last_season
FROM per_race
GROUP BY driverId
