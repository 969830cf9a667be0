-- Season standings on one points scale by finishing position.
WITH once AS (
  SELECT DISTINCT resultId, raceId, driverId, position FROM results
), totals AS (
  SELECT ra.year AS race_year, r.driverId AS driver_id, count(DISTINCT r.raceId) AS races,
         CAST(sum(CASE r.position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                  WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END) AS BIGINT)
           AS total_points,
         count(CASE WHEN r.position = 1 THEN 1 END) AS wins
  FROM once r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY ra.year, r.driverId
)
SELECT race_year, driver_id, races, total_points, total_points / races AS points_per_race, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM totals
