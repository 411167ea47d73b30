-- Summary statistics of every column of the final processed lap_times.
WITH flt AS (
    SELECT l.* FROM lap_times l
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON l.raceId IS NOT DISTINCT FROM m.raceId AND l.file_date = m.fd
)
SELECT 'driver_id' AS column_name, CAST(count(driverId) AS BIGINT) AS count, avg(driverId) AS mean, stddev_samp(driverId) AS stddev, CAST(min(driverId) AS VARCHAR) AS min, CAST(max(driverId) AS VARCHAR) AS max FROM flt
UNION ALL
SELECT 'lap' AS column_name, CAST(count(lap) AS BIGINT) AS count, avg(lap) AS mean, stddev_samp(lap) AS stddev, CAST(min(lap) AS VARCHAR) AS min, CAST(max(lap) AS VARCHAR) AS max FROM flt
UNION ALL
SELECT 'position' AS column_name, CAST(count(position) AS BIGINT) AS count, avg(position) AS mean, stddev_samp(position) AS stddev, CAST(min(position) AS VARCHAR) AS min, CAST(max(position) AS VARCHAR) AS max FROM flt
UNION ALL
SELECT 'time' AS column_name, CAST(count(time) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(time) AS VARCHAR) AS min, CAST(max(time) AS VARCHAR) AS max FROM flt
UNION ALL
SELECT 'milliseconds' AS column_name, CAST(count(milliseconds) AS BIGINT) AS count, avg(milliseconds) AS mean, stddev_samp(milliseconds) AS stddev, CAST(min(milliseconds) AS VARCHAR) AS min, CAST(max(milliseconds) AS VARCHAR) AS max FROM flt
UNION ALL
SELECT 'data_source' AS column_name, CAST(count('') AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min('') AS VARCHAR) AS min, CAST(max('') AS VARCHAR) AS max FROM flt
UNION ALL
SELECT 'file_date' AS column_name, CAST(count(file_date) AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, CAST(min(file_date) AS VARCHAR) AS min, CAST(max(file_date) AS VARCHAR) AS max FROM flt
UNION ALL
SELECT 'race_id' AS column_name, CAST(count(raceId) AS BIGINT) AS count, avg(raceId) AS mean, stddev_samp(raceId) AS stddev, CAST(min(raceId) AS VARCHAR) AS min, CAST(max(raceId) AS VARCHAR) AS max FROM flt
