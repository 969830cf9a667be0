-- Races hosted, seasons spanned and distinct winners per circuit.
WITH hosted AS (
  SELECT circuitId, count(*) AS races, min(year) AS first_season, max(year) AS last_season
  FROM races GROUP BY circuitId
), winners AS (
  SELECT ra.circuitId, count(DISTINCT r.driverId) AS winners
  FROM results r JOIN races ra ON r.raceId = ra.raceId
  WHERE r.position = 1
  GROUP BY ra.circuitId
)
SELECT CAST(c.circuitId AS BIGINT) AS circuit_id, c.name,
       CAST(coalesce(h.races, 0) AS BIGINT) AS races,
       CAST(h.first_season AS INTEGER) AS first_season,
       CAST(h.last_season AS INTEGER) AS last_season,
       CAST(coalesce(w.winners, 0) AS BIGINT) AS winners
FROM circuits c
LEFT JOIN hosted h ON c.circuitId = h.circuitId
LEFT JOIN winners w ON c.circuitId = w.circuitId
