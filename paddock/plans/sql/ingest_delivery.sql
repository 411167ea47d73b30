-- Rows and races of delivery 2021-04-18 per feed.
SELECT 'circuits' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS races_replaced FROM circuits WHERE file_date = '2021-04-18'
UNION ALL
SELECT 'races' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS races_replaced FROM races WHERE file_date = '2021-04-18'
UNION ALL
SELECT 'constructors' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS races_replaced FROM constructors WHERE file_date = '2021-04-18'
UNION ALL
SELECT 'drivers' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(NULL AS BIGINT) AS races_replaced FROM drivers WHERE file_date = '2021-04-18'
UNION ALL
SELECT 'results' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(count(DISTINCT raceId) + max(CASE WHEN raceId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS races_replaced FROM results WHERE file_date = '2021-04-18'
UNION ALL
SELECT 'pit_stops' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(count(DISTINCT raceId) + max(CASE WHEN raceId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS races_replaced FROM pit_stops WHERE file_date = '2021-04-18'
UNION ALL
SELECT 'lap_times' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(count(DISTINCT raceId) + max(CASE WHEN raceId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS races_replaced FROM lap_times WHERE file_date = '2021-04-18'
UNION ALL
SELECT 'qualifying' AS feed, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(count(DISTINCT raceId) + max(CASE WHEN raceId IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS races_replaced FROM qualifying WHERE file_date = '2021-04-18'
