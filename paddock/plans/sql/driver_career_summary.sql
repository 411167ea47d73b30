-- Career totals per driver id.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
pairs AS (SELECT DISTINCT raceId AS race_id, year AS race_year FROM lr WHERE raceId IS NOT NULL AND year IS NOT NULL),
rows AS (SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, file_date FROM fr WHERE driverId IS NOT NULL),
totals AS (SELECT driverId, CAST(count(DISTINCT raceId) AS BIGINT) AS starts,
                  CAST(count(DISTINCT CASE WHEN position = 1 THEN raceId END) AS BIGINT) AS wins,
                  CAST(count(DISTINCT CASE WHEN position BETWEEN 1 AND 3 THEN raceId END) AS BIGINT) AS podiums,
                  sum(CAST(points AS DOUBLE)) AS points
           FROM rows GROUP BY driverId),
years AS (SELECT r.driverId, min(p.race_year) AS first_year, max(p.race_year) AS last_year
          FROM (SELECT DISTINCT driverId, raceId FROM rows) r JOIN pairs p ON p.race_id = r.raceId GROUP BY r.driverId)
SELECT t.driverId AS driver_id, t.starts, t.wins, t.podiums, t.points, y.first_year, y.last_year
FROM totals t LEFT JOIN years y ON y.driverId = t.driverId
