-- Career totals per constructor id.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
pairs AS (SELECT DISTINCT raceId AS race_id, year AS race_year FROM lr WHERE raceId IS NOT NULL AND year IS NOT NULL),
rows AS (SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, file_date FROM fr WHERE constructorId IS NOT NULL),
totals AS (SELECT constructorId, CAST(count(DISTINCT resultId) AS BIGINT) AS entries,
                  CAST(count(DISTINCT CASE WHEN position = 1 THEN raceId END) AS BIGINT) AS wins,
                  sum(CAST(points AS DOUBLE)) AS points
           FROM rows GROUP BY constructorId),
seasons AS (SELECT r.constructorId, count(DISTINCT p.race_year) AS seasons
            FROM (SELECT DISTINCT constructorId, raceId FROM rows) r JOIN pairs p ON p.race_id = r.raceId GROUP BY r.constructorId)
SELECT t.constructorId AS constructor_id, CAST(coalesce(s.seasons, 0) AS BIGINT) AS seasons, t.entries, t.wins, t.points
FROM totals t LEFT JOIN seasons s ON s.constructorId = t.constructorId
