-- Every result whose team exists, with the team's id, nationality and name.
SELECT CAST(t.constructorId AS BIGINT) AS constructor_id, t.nationality, t.name AS team,
       CAST(r.position AS INTEGER) AS position, CAST(r.points AS FLOAT) AS points
FROM results r
JOIN constructors t ON r.constructorId = t.constructorId
