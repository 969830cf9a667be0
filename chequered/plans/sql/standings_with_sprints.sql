WITH entries AS (
    SELECT raceId, driverId, coalesce(points, 0) AS race_points, 0 AS sprint_points,
           CASE WHEN position = 1 THEN 1 ELSE 0 END AS wins, 0 AS sprint_wins
    FROM (SELECT DISTINCT ON (resultId) * FROM results)
    UNION ALL
    SELECT raceId, driverId, 0, coalesce(points, 0), 0, CASE WHEN position = 1 THEN 1 ELSE 0 END
    FROM (SELECT DISTINCT ON (sprintResultId) * FROM sprint_results)
), totals AS (
    SELECT c.year AS race_year, driverId AS driver_id, CAST(sum(race_points) AS DOUBLE) AS race_points,
           CAST(sum(sprint_points) AS DOUBLE) AS sprint_points,
           CAST(sum(race_points) + sum(sprint_points) AS DOUBLE) AS total_points,
           CAST(sum(wins) AS BIGINT) AS wins, CAST(sum(sprint_wins) AS BIGINT) AS sprint_wins
    FROM entries JOIN races c USING (raceId)
    GROUP BY c.year, driverId
)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY race_points DESC, wins DESC) AS INTEGER) AS rank_without_sprints
FROM totals
