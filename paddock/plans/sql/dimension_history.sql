-- From which delivery to which each version of a dimension id held.
WITH versions AS (
    SELECT 'circuits' AS feed, circuitId AS id, file_date, CAST(list_sort(list(DISTINCT nfc_normalize(CAST(row(circuitRef, name, location, country, lat, lng, alt, url) AS VARCHAR)))) AS VARCHAR) AS version
    FROM circuits WHERE circuitId IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'races' AS feed, raceId AS id, file_date, CAST(list_sort(list(DISTINCT nfc_normalize(CAST(row(year, round, circuitId, name, date, time, url) AS VARCHAR)))) AS VARCHAR) AS version
    FROM races WHERE raceId IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'constructors' AS feed, constructorId AS id, file_date, CAST(list_sort(list(DISTINCT nfc_normalize(CAST(row(constructorRef, name, nationality, url) AS VARCHAR)))) AS VARCHAR) AS version
    FROM constructors WHERE constructorId IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'drivers' AS feed, driverId AS id, file_date, CAST(list_sort(list(DISTINCT nfc_normalize(CAST(row(driverRef, number, code, name, dob, nationality, url) AS VARCHAR)))) AS VARCHAR) AS version
    FROM drivers WHERE driverId IS NOT NULL GROUP BY ALL),
days AS (SELECT feed, file_date, row_number() OVER (PARTITION BY feed ORDER BY file_date) AS n FROM (SELECT 'circuits' AS feed, file_date FROM circuits UNION SELECT 'races' AS feed, file_date FROM races UNION SELECT 'constructors' AS feed, file_date FROM constructors UNION SELECT 'drivers' AS feed, file_date FROM drivers)),
placed AS (SELECT v.*, d.n, d.n - row_number() OVER (PARTITION BY v.feed, id, version ORDER BY v.file_date) AS island
           FROM versions v JOIN days d USING (feed, file_date)),
spans AS (SELECT feed, id, min(file_date) AS valid_from, max(n) AS last FROM placed GROUP BY feed, id, version, island)
SELECT s.feed, id, valid_from, d.file_date AS valid_to FROM spans s LEFT JOIN days d ON d.feed = s.feed AND d.n = s.last + 1
