-- Changes of order between two laps that no pit stop explains.
WITH l AS (
    SELECT raceId, driverId, lap, min(position) AS place
    FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId) AS fd FROM lap_times) WHERE file_date = fd
    GROUP BY ALL HAVING min(position) IS NOT NULL AND raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
),
p AS (SELECT raceId, driverId, lap FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId) AS fd FROM pit_stops) WHERE file_date = fd),
m AS (
    SELECT b.raceId, b.driverId, b.lap, a.place AS old, b.place AS new
    FROM l b JOIN l a ON a.raceId = b.raceId AND a.driverId = b.driverId AND a.lap = b.lap - 1
    WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.raceId = b.raceId AND p.driverId = b.driverId AND p.lap IN (b.lap, b.lap - 1))
)
SELECT a.raceId AS race_id, a.lap, a.driverId AS driver_id, b.driverId AS passed_driver_id, a.old AS old_place, a.new AS new_place
FROM m a JOIN m b ON a.raceId = b.raceId AND a.lap = b.lap AND a.old > b.old AND a.new < b.new
