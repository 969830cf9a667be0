-- Head-to-head qualifying record between teammates per season.
WITH u AS (
  SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId) = 1
), cars AS (
  SELECT ra.year AS race_year, u.raceId, u.constructorId, u.driverId,
         min(u.position) AS place
  FROM u JOIN races ra ON u.raceId = ra.raceId
  WHERE u.constructorId IS NOT NULL AND u.position IS NOT NULL
  GROUP BY ra.year, u.raceId, u.constructorId, u.driverId
)
SELECT CAST(a.race_year AS INTEGER) AS race_year, CAST(a.constructorId AS BIGINT) AS constructor_id,
       CAST(a.driverId AS BIGINT) AS driver_a, CAST(b.driverId AS BIGINT) AS driver_b,
       CAST(count(*) AS BIGINT) AS meetings,
       CAST(count(*) FILTER (WHERE a.place < b.place) AS BIGINT) AS a_ahead,
       CAST(count(*) FILTER (WHERE b.place < a.place) AS BIGINT) AS b_ahead
FROM cars a JOIN cars b
  ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY a.race_year, a.constructorId, a.driverId, b.driverId
