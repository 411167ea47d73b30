-- Laps in results against distinct laps timed, per race and driver.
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
r AS (SELECT raceId, driverId, max(laps) AS result_laps FROM fr WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY raceId, driverId),
t AS (SELECT raceId, driverId, count(DISTINCT lap) AS timed_laps FROM flt WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY raceId, driverId)
SELECT r.raceId AS race_id, r.driverId AS driver_id, r.result_laps, CAST(coalesce(t.timed_laps, 0) AS BIGINT) AS timed_laps,
       r.result_laps = coalesce(t.timed_laps, 0) AS agrees
FROM r LEFT JOIN t ON r.raceId = t.raceId AND r.driverId = t.driverId
