-- Distinct laps led per race and driver.
WITH flt AS (
    SELECT l.* FROM lap_times l
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON l.raceId IS NOT DISTINCT FROM m.raceId AND l.file_date = m.fd
)
SELECT raceId AS race_id, driverId AS driver_id, CAST(count(DISTINCT lap) AS BIGINT) AS laps_led
FROM flt WHERE position = 1 AND raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL
GROUP BY raceId, driverId
