-- Per race and driver: laps, best, mean and total over distinct timings.
WITH flt AS (
    SELECT l.* FROM lap_times l
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON l.raceId IS NOT DISTINCT FROM m.raceId AND l.file_date = m.fd
),
tl AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM flt
       WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL)
SELECT race_id, driver_id, CAST(count(DISTINCT lap) AS BIGINT) AS laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM tl GROUP BY race_id, driver_id
