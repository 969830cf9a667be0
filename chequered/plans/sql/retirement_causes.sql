WITH ends AS (
    SELECT c.year AS race_year, r.constructorId AS constructor_id, r.laps, lower(trim(s.status, ' ')) AS text
    FROM (SELECT DISTINCT ON (resultId) * FROM results) r
    JOIN races c USING (raceId)
    LEFT JOIN statuses s ON CAST(s.statusId AS VARCHAR) = r.statusId
), causes AS (
    SELECT *, CASE WHEN text IS NULL THEN 'unknown'
                   WHEN text = 'finished' OR text LIKE '+%' THEN 'finished'
                   WHEN text IN ('accident', 'collision', 'spun off') THEN 'accident'
                   WHEN text IN ('disqualified', 'withdrawn', 'driver unwell') THEN 'other'
                   ELSE 'mechanical' END AS cause
    FROM ends
)
SELECT race_year, constructor_id, count(*) AS starts,
       count(*) FILTER (cause = 'finished') AS finished, count(*) FILTER (cause = 'accident') AS accident,
       count(*) FILTER (cause = 'mechanical') AS mechanical, count(*) FILTER (cause = 'other') AS other,
       count(*) FILTER (cause = 'unknown') AS unknown, CAST(sum(laps) AS BIGINT) AS laps,
       CASE WHEN count(*) FILTER (cause = 'mechanical') > 0
            THEN CAST(sum(laps) AS DOUBLE) / count(*) FILTER (cause = 'mechanical') END AS laps_per_failure
FROM causes
GROUP BY race_year, constructor_id
