-- Races of 2021 up to round 5.
WITH lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(CAST(date AS VARCHAR) || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp
FROM lr WHERE year = 2021 AND round <= 5
