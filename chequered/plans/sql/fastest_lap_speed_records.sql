-- Highest fastest-lap speed per circuit and the cars that reached it.
WITH f AS (
  SELECT r.raceId, r.driverId, r.fastestLapSpeed, ra.circuitId, ra.year
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  WHERE r.fastestLapSpeed IS NOT NULL
), m AS (
  SELECT circuitId, max(fastestLapSpeed) AS top FROM f GROUP BY circuitId
)
SELECT DISTINCT CAST(f.circuitId AS BIGINT) AS circuit_id, CAST(f.raceId AS BIGINT) AS race_id,
       CAST(f.driverId AS BIGINT) AS driver_id, CAST(f.year AS INTEGER) AS race_year,
       CAST(f.fastestLapSpeed AS FLOAT) AS speed
FROM f JOIN m ON f.circuitId = m.circuitId AND f.fastestLapSpeed = m.top
