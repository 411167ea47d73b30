-- Points, wins and rank of every driver after each round of a season.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT raceId, year, min(round) AS round FROM races
       WHERE file_date = (SELECT max(file_date) FROM races) AND year IS NOT NULL AND round IS NOT NULL GROUP BY raceId, year),
rows AS (SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed FROM fr WHERE driverId IS NOT NULL),
scored AS (SELECT l.year, l.round, r.* EXCLUDE (rank) FROM rows r JOIN lr l USING (raceId)),
rounds AS (SELECT DISTINCT year, round FROM scored),
total AS (SELECT o.year, o.round, s.driverId, sum(coalesce(CAST(s.points AS DOUBLE), 0)) AS total_points,
                 count(DISTINCT CASE WHEN s.position = 1 THEN s.raceId END) AS wins
          FROM rounds o JOIN scored s ON s.year = o.year AND s.round <= o.round GROUP BY ALL)
SELECT year AS race_year, round, driverId AS driver_id, total_points, wins,
       CAST(rank() OVER (PARTITION BY year, round ORDER BY wins DESC, total_points DESC) AS INTEGER) AS rank
FROM total
