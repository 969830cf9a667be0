-- Share of each team's starts per season that ended unclassified.
WITH u AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId) = 1
)
SELECT CAST(ra.year AS INTEGER) AS race_year, CAST(u.constructorId AS BIGINT) AS constructor_id,
       CAST(count(*) AS BIGINT) AS starts,
       CAST(count(*) FILTER (WHERE u.position IS NULL) AS BIGINT) AS unclassified,
       CAST(count(*) FILTER (WHERE u.position IS NULL) AS DOUBLE) / count(*) AS unclassified_share
FROM u JOIN races ra ON u.raceId = ra.raceId
WHERE u.constructorId IS NOT NULL
GROUP BY ra.year, u.constructorId
