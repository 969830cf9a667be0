-- Per circuit: consecutive positioned lap pairs, position changes over them and the
-- changes per pair, over races with lap data (races with at least one pair).
WITH laps AS (
  SELECT * FROM lap_times WHERE position IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap) = 1
), pairs AS (
  SELECT raceId,
         CASE WHEN lag(lap) OVER w = lap - 1 THEN abs(lag(position) OVER w - position) END
           AS change
  FROM laps
  WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap)
), per_race AS (
  SELECT raceId, count(*) AS lap_pairs, sum(change) AS position_changes
  FROM pairs WHERE change IS NOT NULL GROUP BY raceId
)
SELECT CAST(ra.circuitId AS BIGINT) AS circuit_id, CAST(count(*) AS BIGINT) AS races,
       CAST(sum(lap_pairs) AS BIGINT) AS lap_pairs,
       CAST(sum(position_changes) AS BIGINT) AS position_changes,
       CAST(sum(position_changes) AS DOUBLE) / sum(lap_pairs) AS changes_per_lap_pair
FROM per_race p JOIN races ra ON p.raceId = ra.raceId
GROUP BY ra.circuitId
