WITH laps AS (
    SELECT DISTINCT raceId, driverId, lap, milliseconds
    FROM lap_times
    WHERE raceId IN (SELECT raceId FROM pit_stops)
), stops AS (
    SELECT DISTINCT raceId, driverId, lap FROM pit_stops
), numbered AS (
    SELECT l.*,
           1 + (SELECT count(*) FROM stops s
                WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint,
           EXISTS (SELECT 1 FROM stops s
                   WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap) AS stopped
    FROM laps l
), marked AS (
    SELECT *,
           CASE WHEN NOT stopped
                 AND lap > min(lap) OVER (PARTITION BY raceId, driverId, stint)
                THEN CAST(milliseconds AS BIGINT) END AS clean_ms,
           CASE WHEN clean_ms IS NOT NULL THEN lap END AS clean_lap
    FROM numbered
)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INTEGER) AS stint,
       min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       count(clean_ms) AS clean_laps, avg(clean_ms) AS mean_ms,
       -- The slope in whole numbers up to the division, so that nothing is rounded before it.
       CASE WHEN count(clean_ms) > 1
            THEN (count(clean_ms) * sum(clean_lap * clean_ms) - sum(clean_lap) * sum(clean_ms))
                 / (count(clean_ms) * sum(clean_lap * clean_lap) - sum(clean_lap) * sum(clean_lap))
       END AS trend_ms
FROM marked
GROUP BY ALL
