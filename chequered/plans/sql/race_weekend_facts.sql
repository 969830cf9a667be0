WITH cars AS (
    SELECT DISTINCT resultId, raceId, driverId, constructorId, grid, position, points FROM results
), laps AS (
    SELECT raceId, driverId, count(milliseconds) AS timed_laps, min(milliseconds) AS best_lap_ms,
           avg(milliseconds) AS mean_lap_ms, count(*) FILTER (position = 1) AS laps_led
    FROM (SELECT DISTINCT raceId, driverId, lap, position, milliseconds FROM lap_times)
    GROUP BY raceId, driverId
), stops AS (
    SELECT raceId, driverId, count(DISTINCT stop) AS stops, sum(milliseconds) AS stop_ms
    FROM (SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops)
    GROUP BY raceId, driverId
), grid_order AS (
    SELECT raceId, driverId, min(position) AS qualifying_position
    FROM qualifying
    GROUP BY raceId, driverId
)
SELECT c.resultId AS result_id, r.year AS race_year, c.raceId AS race_id, c.driverId AS driver_id,
       c.constructorId AS constructor_id, qualifying_position, c.grid, c.position, c.points,
       coalesce(timed_laps, 0) AS timed_laps, best_lap_ms, mean_lap_ms,
       coalesce(laps_led, 0) AS laps_led, coalesce(stops, 0) AS stops,
       CAST(stop_ms AS BIGINT) AS stop_ms
FROM cars c
JOIN races r USING (raceId)
LEFT JOIN grid_order q ON q.raceId = c.raceId AND q.driverId = c.driverId
LEFT JOIN laps l ON l.raceId = c.raceId AND l.driverId = c.driverId
LEFT JOIN stops s ON s.raceId = c.raceId AND s.driverId = c.driverId
