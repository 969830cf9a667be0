-- Lap-time rows breaking a rule, with the first rule broken; one copy of each
-- set of identical rows that breaks no other rule passes.
WITH flagged AS (
  SELECT l.*,
         CASE
           WHEN l.raceId IS NULL OR NOT EXISTS (SELECT 1 FROM races x WHERE x.raceId = l.raceId)
             THEN 'unknown_race'
           WHEN l.driverId IS NULL OR NOT EXISTS (SELECT 1 FROM drivers x WHERE x.driverId = l.driverId)
             THEN 'unknown_driver'
           WHEN l.milliseconds IS NULL THEN 'no_time'
           WHEN NOT coalesce(regexp_full_match(l.time, '[0-9]+:[0-5][0-9]\.[0-9]{3}'), false)
                OR TRY_CAST(split_part(l.time, ':', 1) AS BIGINT) * 60000
                   + TRY_CAST(replace(split_part(l.time, ':', 2), '.', '') AS BIGINT)
                   <> l.milliseconds
             THEN 'text_mismatch'
         END AS reason
  FROM lap_times l
), numbered AS (
  SELECT raceId, driverId, lap, reason,
         row_number() OVER (PARTITION BY raceId, driverId, lap, position, time, milliseconds)
           AS copy_no
  FROM flagged
)
SELECT CAST(raceId AS BIGINT) AS race_id, CAST(driverId AS BIGINT) AS driver_id,
       CAST(lap AS INTEGER) AS lap, coalesce(reason, 'duplicate') AS reason
FROM numbered
WHERE reason IS NOT NULL OR copy_no > 1
