-- Cars whose starting slot differs from their qualifying place.
WITH r AS (
  SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId) = 1
), q AS (
  SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId) = 1
)
SELECT CAST(r.raceId AS BIGINT) AS race_id, CAST(r.driverId AS BIGINT) AS driver_id,
       CAST(q.position AS INTEGER) AS qualifying_position, CAST(r.grid AS INTEGER) AS grid,
       CAST(r.grid - q.position AS INTEGER) AS slots_moved
FROM r JOIN q ON r.raceId = q.raceId AND r.driverId = q.driverId
WHERE q.position IS NOT NULL AND r.grid <> q.position
