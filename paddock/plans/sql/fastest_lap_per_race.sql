-- Drivers holding each race's best lap time, with their first lap at it.
WITH flt AS (
    SELECT l.* FROM lap_times l
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON l.raceId IS NOT DISTINCT FROM m.raceId AND l.file_date = m.fd
),
tl AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM flt
       WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL),
best AS (SELECT race_id, min(milliseconds) AS best_ms FROM tl GROUP BY race_id)
SELECT tl.race_id, tl.driver_id, min(tl.lap) AS lap, min(best.best_ms) AS best_ms
FROM tl JOIN best ON tl.race_id = best.race_id AND tl.milliseconds = best.best_ms
GROUP BY tl.race_id, tl.driver_id
