-- Teammate circles: least driver id reachable through same-team, same-season links.
WITH RECURSIVE members AS (
  SELECT DISTINCT r.driverId, ra.year, r.constructorId
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  WHERE r.driverId IS NOT NULL AND r.constructorId IS NOT NULL
), links AS (
  SELECT DISTINCT a.driverId AS src, b.driverId AS dst
  FROM members a JOIN members b ON a.year = b.year AND a.constructorId = b.constructorId
), reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT reach.src, links.dst FROM reach JOIN links ON reach.dst = links.src
), labels AS (
  SELECT src AS driver_id, min(dst) AS component_id FROM reach GROUP BY src
)
SELECT CAST(driver_id AS BIGINT) AS driver_id, CAST(component_id AS BIGINT) AS component_id,
       CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
FROM labels
