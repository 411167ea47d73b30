-- Top-ten finishes of the final results with the position score 11 - position.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
ld AS (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers)),
lc AS (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors)),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
scores AS (
    SELECT lr.year AS race_year, lc.name AS team_name,
           ld.name.forename || ' ' || ld.name.surname AS driver_name,
           fr.position, fr.points, 11 - fr.position AS normalized_point
    FROM fr
    JOIN lr ON lr.raceId = fr.raceId
    JOIN lc ON lc.constructorId = fr.constructorId
    JOIN ld ON ld.driverId = fr.driverId
    WHERE fr.position <= 10
)
SELECT race_year, team_name, driver_name, position, points, CAST(normalized_point AS INTEGER) AS normalized_point FROM scores
