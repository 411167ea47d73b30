-- Per delivery: total, malformed, keyless, repeated and unclassified results rows.
WITH d AS (SELECT file_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM results) GROUP BY file_date)
SELECT r.file_date, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE resultId IS NULL AND raceId IS NULL AND driverId IS NULL AND constructorId IS NULL AND number IS NULL AND grid IS NULL AND position IS NULL AND positionText IS NULL AND positionOrder IS NULL AND points IS NULL AND laps IS NULL AND time IS NULL AND milliseconds IS NULL AND fastestLap IS NULL AND rank IS NULL AND fastestLapTime IS NULL AND fastestLapSpeed IS NULL AND statusId IS NULL) AS BIGINT) AS malformed_rows,
       CAST(count(*) FILTER (WHERE raceId IS NULL) AS BIGINT) AS null_race_rows,
       CAST(count(*) FILTER (WHERE resultId IS NULL) AS BIGINT) AS null_result_rows,
       CAST(count(*) - min(d.distinct_rows) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE position IS NULL) AS BIGINT) AS unclassified_rows
FROM results r JOIN d ON d.file_date = r.file_date GROUP BY r.file_date
