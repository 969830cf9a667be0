-- Each team's points per race and over its previous five races (calendar order).
WITH u AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId) = 1
), per_race AS (
  SELECT u.raceId, u.constructorId, ra.year, ra.date,
         sum(CAST(coalesce(u.points, 0) AS DOUBLE)) AS race_points
  FROM u JOIN races ra ON u.raceId = ra.raceId
  WHERE u.constructorId IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(constructorId AS BIGINT) AS constructor_id,
       CAST(year AS INTEGER) AS race_year, race_points,
       CAST(coalesce(sum(race_points) OVER (PARTITION BY constructorId
                     ORDER BY date ASC NULLS LAST, raceId
                     ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS form_points,
       CAST(count(*) OVER (PARTITION BY constructorId ORDER BY date ASC NULLS LAST, raceId
                          ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS BIGINT) AS races_counted
FROM per_race
