-- Races whose results arrived in more than one delivery.
WITH per AS (SELECT raceId, file_date, count(*) AS row_count, count(DISTINCT driverId) AS drivers
        FROM results WHERE raceId IS NOT NULL GROUP BY raceId, file_date),
flagged AS (SELECT *, count(*) OVER (PARTITION BY raceId) AS deliveries, max(file_date) OVER (PARTITION BY raceId) AS latest FROM per)
SELECT raceId AS race_id, file_date, CAST(row_count AS BIGINT) AS row_count, CAST(drivers AS BIGINT) AS drivers,
       file_date = latest AS is_latest
FROM flagged WHERE deliveries >= 2
