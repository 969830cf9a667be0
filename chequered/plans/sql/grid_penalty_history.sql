-- Per season and driver: starts from behind the qualifying place (pit lane apart),
-- places given up, and pit-lane starts, over known races.
WITH r AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId) = 1
), q AS (
  SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId) = 1
), pairs AS (
  SELECT ra.year, r.driverId, r.grid, q.position AS qpos
  FROM r JOIN q ON r.raceId = q.raceId AND r.driverId = q.driverId
  JOIN races ra ON r.raceId = ra.raceId
  WHERE q.position IS NOT NULL AND r.grid <> q.position
)
SELECT CAST(year AS INTEGER) AS race_year, CAST(driverId AS BIGINT) AS driver_id,
       CAST(count(*) FILTER (WHERE grid > 0 AND grid > qpos) AS BIGINT) AS penalised_starts,
       CAST(coalesce(sum(grid - qpos) FILTER (WHERE grid > 0 AND grid > qpos), 0) AS BIGINT)
         AS places_lost,
       CAST(count(*) FILTER (WHERE grid = 0) AS BIGINT) AS pit_lane_starts
FROM pairs
WHERE (grid > 0 AND grid > qpos) OR grid = 0
GROUP BY year, driverId
