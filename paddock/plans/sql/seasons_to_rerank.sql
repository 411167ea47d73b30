-- Per delivery, the seasons into which it writes races or from which a moved race goes.
WITH written AS (
    SELECT r.raceId, ra.year, r.file_date, count(*) AS n
    FROM results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
    JOIN constructors co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
    JOIN drivers dr ON dr.driverId = r.driverId AND dr.file_date = r.file_date
    GROUP BY ALL),
days AS (SELECT DISTINCT file_date AS day FROM written),
-- What the table holds after each delivery: every race as last written until then.
held AS (SELECT day, raceId, year, n, file_date FROM days JOIN written ON file_date <= day
         QUALIFY file_date = max(file_date) OVER (PARTITION BY day, raceId)),
steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS earlier FROM days),
gone AS (SELECT s.day, h.year, count(DISTINCT h.raceId) AS lost FROM steps s JOIN held h ON h.day = s.earlier
         WHERE NOT EXISTS (SELECT 1 FROM held k WHERE k.day = s.day AND k.raceId = h.raceId AND k.year IS NOT DISTINCT FROM h.year)
         GROUP BY ALL),
came AS (SELECT file_date AS day, year, count(DISTINCT raceId) AS written FROM written GROUP BY ALL),
touched AS (SELECT day, year FROM gone UNION SELECT day, year FROM came)
SELECT t.day AS file_date, t.year AS race_year, coalesce(c.written, 0) AS races_written, coalesce(g.lost, 0) AS races_lost,
       CAST(coalesce((SELECT sum(n) FROM held h WHERE h.day = t.day AND h.year IS NOT DISTINCT FROM t.year), 0) AS BIGINT) AS season_rows
FROM touched t
LEFT JOIN came c ON c.day = t.day AND c.year IS NOT DISTINCT FROM t.year
LEFT JOIN gone g ON g.day = t.day AND g.year IS NOT DISTINCT FROM t.year
