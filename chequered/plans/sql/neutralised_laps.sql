-- Per race and lap: median lap time of the field against the race median; a lap
-- is neutralised when its median is at least 1.3 times the race's.
WITH laps AS (
  SELECT * FROM lap_times WHERE milliseconds IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap) = 1
), per_lap AS (
  SELECT raceId, lap, count(*) AS cars, median(milliseconds) AS lap_median_ms
  FROM laps GROUP BY raceId, lap
), per_race AS (
  SELECT raceId, median(milliseconds) AS race_median_ms FROM laps GROUP BY raceId
)
SELECT CAST(l.raceId AS BIGINT) AS race_id, CAST(l.lap AS INTEGER) AS lap,
       CAST(l.cars AS BIGINT) AS cars, CAST(l.lap_median_ms AS DOUBLE) AS lap_median_ms,
       CAST(r.race_median_ms AS DOUBLE) AS race_median_ms,
       l.lap_median_ms >= 1.3 * r.race_median_ms AS neutralised
FROM per_lap l JOIN per_race r ON l.raceId = r.raceId
