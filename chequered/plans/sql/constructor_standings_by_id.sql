-- Season standings per team id over results of known races (repeats counted).
WITH totals AS (
  SELECT ra.year AS race_year, r.constructorId AS constructor_id,
         CAST(sum(r.points) AS DOUBLE) AS total_points,
         CAST(count(CASE WHEN r.position = 1 THEN 1 END) AS BIGINT) AS wins
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  GROUP BY ra.year, r.constructorId
)
SELECT CAST(race_year AS INTEGER) AS race_year, CAST(constructor_id AS BIGINT) AS constructor_id,
       total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year
                         ORDER BY total_points DESC NULLS LAST, wins DESC) AS INTEGER) AS rank
FROM totals
