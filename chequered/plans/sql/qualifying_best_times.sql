-- Valid session times (minutes:ss.mmm) and the best of them per qualifying entry.
WITH q AS (
  SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId) = 1
), parsed AS (
  SELECT qualifyId, raceId, driverId,
         CASE WHEN regexp_full_match(q1, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
              THEN TRY_CAST(split_part(q1, ':', 1) AS BIGINT) * 60000
                   + TRY_CAST(replace(split_part(q1, ':', 2), '.', '') AS BIGINT) END AS t1,
         CASE WHEN regexp_full_match(q2, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
              THEN TRY_CAST(split_part(q2, ':', 1) AS BIGINT) * 60000
                   + TRY_CAST(replace(split_part(q2, ':', 2), '.', '') AS BIGINT) END AS t2,
         CASE WHEN regexp_full_match(q3, '[0-9]+:[0-5][0-9]\.[0-9]{3}')
              THEN TRY_CAST(split_part(q3, ':', 1) AS BIGINT) * 60000
                   + TRY_CAST(replace(split_part(q3, ':', 2), '.', '') AS BIGINT) END AS t3
  FROM q
)
SELECT CAST(qualifyId AS BIGINT) AS qualify_id, CAST(raceId AS BIGINT) AS race_id,
       CAST(driverId AS BIGINT) AS driver_id,
       CAST((t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT AS INTEGER)
         AS sessions,
       CAST(least(t1, t2, t3) AS BIGINT) AS best_ms
FROM parsed
