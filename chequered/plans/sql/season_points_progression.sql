-- Running season points and races started after each race, in calendar order.
WITH u AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId) = 1
), per_race AS (
  SELECT u.raceId, u.driverId, ra.year, ra.date,
         sum(CAST(coalesce(u.points, 0) AS DOUBLE)) AS pts
  FROM u JOIN races ra ON u.raceId = ra.raceId
  GROUP BY u.raceId, u.driverId, ra.year, ra.date
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
       CAST(year AS INTEGER) AS race_year,
       CAST(sum(pts) OVER w AS DOUBLE) AS season_points,
       CAST(count(*) OVER w AS BIGINT) AS races_so_far
FROM per_race
WINDOW w AS (PARTITION BY year, driverId ORDER BY date ASC NULLS LAST, raceId
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
