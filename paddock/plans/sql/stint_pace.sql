-- Laps and mean lap time per race, driver and stint between pit stops.
WITH flt AS (
    SELECT l.* FROM lap_times l
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON l.raceId IS NOT DISTINCT FROM m.raceId AND l.file_date = m.fd
),
fps AS (
    SELECT p.* FROM pit_stops p
    JOIN (SELECT raceId, max(file_date) AS fd FROM pit_stops GROUP BY raceId) m
      ON p.raceId IS NOT DISTINCT FROM m.raceId AND p.file_date = m.fd
),
tl AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap, milliseconds FROM flt
       WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL AND milliseconds IS NOT NULL),
stop_laps AS (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, lap FROM fps
              WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL),
numbered AS (SELECT tl.*, CAST(1 + (SELECT count(*) FROM stop_laps s WHERE s.race_id = tl.race_id AND s.driver_id = tl.driver_id AND s.lap < tl.lap) AS INTEGER) AS stint FROM tl)
SELECT race_id, driver_id, stint, CAST(count(DISTINCT lap) AS BIGINT) AS laps, min(lap) AS first_lap,
       max(lap) AS last_lap, avg(milliseconds) AS mean_ms
FROM numbered GROUP BY race_id, driver_id, stint
