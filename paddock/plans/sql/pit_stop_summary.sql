-- Per race and driver: distinct stops, total and fastest stop time.
WITH fps AS (
    SELECT p.* FROM pit_stops p
    JOIN (SELECT raceId, max(file_date) AS fd FROM pit_stops GROUP BY raceId) m
      ON p.raceId IS NOT DISTINCT FROM m.raceId AND p.file_date = m.fd
)
SELECT race_id, driver_id, CAST(count(DISTINCT stop) AS BIGINT) AS stops,
       CAST(sum(milliseconds) AS BIGINT) AS total_ms, min(milliseconds) AS fastest_ms
FROM (SELECT DISTINCT raceId AS race_id, driverId AS driver_id, stop, milliseconds FROM fps
      WHERE raceId IS NOT NULL AND driverId IS NOT NULL)
GROUP BY race_id, driver_id
