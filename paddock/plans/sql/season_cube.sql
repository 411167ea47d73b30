-- Points, wins, races and drivers at all levels of season, nationality and team.
WITH j AS (
    SELECT ra.year AS race_year, r.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           d.nationality AS driver_nationality, co.name AS team, r.points, r.position, r.file_date, r.raceId AS race_id
    FROM results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
    JOIN constructors co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
),
rr AS (
    SELECT j.* FROM j JOIN (SELECT race_id, max(file_date) AS fd FROM j GROUP BY race_id) m
      ON j.race_id = m.race_id AND j.file_date = m.fd
)
SELECT GROUPING(race_year) = 0 AS by_year, GROUPING(driver_nationality) = 0 AS by_nationality, GROUPING(team) = 0 AS by_team,
       race_year, driver_nationality, team, sum(coalesce(CAST(points AS DOUBLE), 0)) AS points,
       count(*) FILTER (position = 1) AS wins, count(DISTINCT race_id) AS races, count(DISTINCT driver_name) AS drivers
FROM rr GROUP BY CUBE (race_year, driver_nationality, team) HAVING count(*) > 0
