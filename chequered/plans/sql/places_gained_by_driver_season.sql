-- Mean and best places gained from grid to finish per driver and season.
WITH u AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId) = 1
)
SELECT CAST(ra.year AS INTEGER) AS race_year, CAST(u.driverId AS BIGINT) AS driver_id,
       CAST(count(*) AS BIGINT) AS classified_starts,
       avg(u.grid - u.position) AS avg_places_gained,
       CAST(max(u.grid - u.position) AS INTEGER) AS best_gain
FROM u JOIN races ra ON u.raceId = ra.raceId
WHERE u.position IS NOT NULL AND u.grid > 0
GROUP BY ra.year, u.driverId
