WITH entries AS (
    SELECT DISTINCT r.resultId, r.raceId, r.driverId, r.constructorId, c.year, c.date
    FROM results r JOIN races c USING (raceId)
), compared AS (
    SELECT *,
           row_number() OVER career AS place,
           CASE WHEN lag(resultId) OVER career IS NOT NULL
                 AND lag(constructorId) OVER career IS NOT DISTINCT FROM constructorId
                THEN 0 ELSE 1 END AS starts
    FROM entries
    WINDOW career AS (PARTITION BY driverId ORDER BY year, date NULLS LAST, raceId, resultId)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY driverId ORDER BY place) AS spell
    FROM compared
)
SELECT driverId AS driver_id, CAST(spell AS INTEGER) AS spell,
       any_value(constructorId) AS constructor_id,
       arg_min(raceId, place) AS first_race_id, arg_max(raceId, place) AS last_race_id,
       min(year) AS first_season, max(year) AS last_season, count(*) AS results
FROM numbered
GROUP BY driverId, spell
