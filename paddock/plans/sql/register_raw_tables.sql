-- Row count of every raw feed.
SELECT 'circuits' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM circuits
UNION ALL
SELECT 'races' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM races
UNION ALL
SELECT 'constructors' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM constructors
UNION ALL
SELECT 'drivers' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM drivers
UNION ALL
SELECT 'results' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM results
UNION ALL
SELECT 'pit_stops' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM pit_stops
UNION ALL
SELECT 'lap_times' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM lap_times
UNION ALL
SELECT 'qualifying' AS feed, CAST(count(*) AS BIGINT) AS row_count FROM qualifying
