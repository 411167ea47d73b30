-- Newest-snapshot races whose start time is neither the placeholder nor a clock time.
WITH lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT raceId AS race_id, year AS race_year, date, time
FROM lr WHERE time IS NOT NULL AND time <> '\N'
  AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
