-- In-lap and out-lap of every pit stop against the median of the stint's other laps.
WITH fr AS (
    SELECT r.* FROM lap_times r
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
fp AS (
    SELECT r.* FROM pit_stops r
    JOIN (SELECT raceId, max(file_date) AS fd FROM pit_stops GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
laps AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM fr GROUP BY ALL),
stops AS (SELECT raceId, driverId, lap, min(stop) AS stop FROM fp
          WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL GROUP BY ALL),
spans AS (SELECT *, lag(lap) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS previous FROM stops),
free AS (SELECT * FROM laps l WHERE ms IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM stops s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND l.lap IN (s.lap, s.lap + 1))),
middle AS (SELECT s.raceId, s.driverId, s.lap, median(f.ms) AS median_ms
           FROM spans s JOIN free f ON f.raceId = s.raceId AND f.driverId = s.driverId AND f.lap <= s.lap
                                    AND (s.previous IS NULL OR f.lap > s.previous) GROUP BY ALL)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.lap, s.stop, i.ms AS in_lap_ms, o.ms AS out_lap_ms, m.median_ms,
       i.ms + o.ms - 2 * m.median_ms AS time_loss_ms
FROM spans s
LEFT JOIN laps i ON i.raceId = s.raceId AND i.driverId = s.driverId AND i.lap = s.lap
LEFT JOIN laps o ON o.raceId = s.raceId AND o.driverId = s.driverId AND o.lap = s.lap + 1
LEFT JOIN middle m ON m.raceId = s.raceId AND m.driverId = s.driverId AND m.lap = s.lap
