-- Per feed and delivery: total, distinct and repeated rows.
SELECT 'circuits' AS feed, t.file_date, CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM (SELECT file_date, count(*) AS n FROM circuits GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM circuits) GROUP BY file_date) d ON d.file_date = t.file_date
UNION ALL
SELECT 'races' AS feed, t.file_date, CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM (SELECT file_date, count(*) AS n FROM races GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM races) GROUP BY file_date) d ON d.file_date = t.file_date
UNION ALL
SELECT 'constructors' AS feed, t.file_date, CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM (SELECT file_date, count(*) AS n FROM constructors GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM constructors) GROUP BY file_date) d ON d.file_date = t.file_date
UNION ALL
SELECT 'drivers' AS feed, t.file_date, CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM (SELECT file_date, count(*) AS n FROM drivers GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM drivers) GROUP BY file_date) d ON d.file_date = t.file_date
UNION ALL
SELECT 'results' AS feed, t.file_date, CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM (SELECT file_date, count(*) AS n FROM results GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM results) GROUP BY file_date) d ON d.file_date = t.file_date
UNION ALL
SELECT 'pit_stops' AS feed, t.file_date, CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM (SELECT file_date, count(*) AS n FROM pit_stops GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM pit_stops) GROUP BY file_date) d ON d.file_date = t.file_date
UNION ALL
SELECT 'lap_times' AS feed, t.file_date, CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM (SELECT file_date, count(*) AS n FROM lap_times GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM lap_times) GROUP BY file_date) d ON d.file_date = t.file_date
UNION ALL
SELECT 'qualifying' AS feed, t.file_date, CAST(t.n AS BIGINT) AS total_rows, CAST(d.n AS BIGINT) AS distinct_rows, CAST(t.n - d.n AS BIGINT) AS repeated_rows
FROM (SELECT file_date, count(*) AS n FROM qualifying GROUP BY file_date) t
JOIN (SELECT file_date, count(*) AS n FROM (SELECT DISTINCT * FROM qualifying) GROUP BY file_date) d ON d.file_date = t.file_date
