-- All-time points per team name; races and drivers are not checked.
SELECT t.name AS team, CAST(sum(r.points) AS DOUBLE) AS points
FROM results r
JOIN constructors t ON r.constructorId = t.constructorId
GROUP BY t.name
