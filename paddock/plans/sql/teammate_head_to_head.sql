-- Teammate pairings per season and team, and who finished ahead.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
pairs AS (SELECT DISTINCT raceId AS race_id, year AS race_year FROM lr WHERE raceId IS NOT NULL AND year IS NOT NULL),
cars AS (SELECT DISTINCT raceId, driverId, constructorId, position FROM fr
         WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL AND position IS NOT NULL)
SELECT p.race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       CAST(count(*) AS BIGINT) AS races,
       CAST(count(*) FILTER (WHERE a.position < b.position) AS BIGINT) AS a_ahead,
       CAST(count(*) FILTER (WHERE b.position < a.position) AS BIGINT) AS b_ahead
FROM cars a JOIN cars b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
JOIN pairs p ON p.race_id = a.raceId
GROUP BY p.race_year, a.constructorId, a.driverId, b.driverId
