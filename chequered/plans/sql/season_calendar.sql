-- Races, circuits used and first and last race date per season.
SELECT CAST(year AS INTEGER) AS race_year, CAST(count(*) AS BIGINT) AS races,
       CAST(count(DISTINCT circuitId) AS BIGINT) AS circuits,
       min(date) AS first_date, max(date) AS last_date
FROM races
GROUP BY year
