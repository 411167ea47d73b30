-- Each result's reported fastest lap against the lap-time feed.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
flt AS (
    SELECT l.* FROM lap_times l
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON l.raceId IS NOT DISTINCT FROM m.raceId AND l.file_date = m.fd
),
best AS (SELECT raceId, driverId, min(milliseconds) AS best_ms FROM flt
         WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND milliseconds IS NOT NULL GROUP BY raceId, driverId),
best_lap AS (SELECT f.raceId, f.driverId, min(f.lap) AS best_lap, min(b.best_ms) AS best_ms FROM flt f
             JOIN best b ON f.raceId = b.raceId AND f.driverId = b.driverId AND f.milliseconds = b.best_ms
             GROUP BY f.raceId, f.driverId)
SELECT r.raceId AS race_id, r.driverId AS driver_id, r.fastestLap AS fastest_lap,
       CASE WHEN regexp_full_match(r.fastestLapTime, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END AS reported_ms, b.best_lap, b.best_ms,
       CASE WHEN (CASE WHEN regexp_full_match(r.fastestLapTime, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END) IS NULL OR b.best_ms IS NULL THEN NULL
            ELSE (CASE WHEN regexp_full_match(r.fastestLapTime, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(r.fastestLapTime, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END) = b.best_ms AND r.fastestLap = b.best_lap END AS agrees
FROM fr r LEFT JOIN best_lap b ON r.raceId = b.raceId AND r.driverId = b.driverId
WHERE r.raceId IS NOT NULL AND r.driverId IS NOT NULL AND r.fastestLap IS NOT NULL
