-- Every driver's elapsed time after each lap and the gap to the leader at that lap.
WITH fr AS (
    SELECT r.* FROM lap_times r
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
laps AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM fr
         WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap >= 1 GROUP BY ALL),
elapsed AS (SELECT a.raceId, a.driverId, a.lap, CASE WHEN count(b.ms) = any_value(a.lap) THEN CAST(sum(b.ms) AS BIGINT) END AS elapsed_ms
            FROM laps a JOIN laps b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap <= a.lap GROUP BY a.raceId, a.driverId, a.lap)
SELECT raceId AS race_id, driverId AS driver_id, lap, elapsed_ms,
       elapsed_ms - (min(elapsed_ms) OVER (PARTITION BY raceId, lap)) AS gap_ms
FROM elapsed
