-- Dimension ids listed more than once in one snapshot, with their distinct versions.
SELECT 'circuits' AS feed, file_date, circuitId AS id, CAST(sum(n) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM circuits WHERE circuitId IS NOT NULL GROUP BY ALL)
GROUP BY file_date, circuitId HAVING sum(n) >= 2
UNION ALL
SELECT 'races' AS feed, file_date, raceId AS id, CAST(sum(n) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM races WHERE raceId IS NOT NULL GROUP BY ALL)
GROUP BY file_date, raceId HAVING sum(n) >= 2
UNION ALL
SELECT 'constructors' AS feed, file_date, constructorId AS id, CAST(sum(n) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM constructors WHERE constructorId IS NOT NULL GROUP BY ALL)
GROUP BY file_date, constructorId HAVING sum(n) >= 2
UNION ALL
SELECT 'drivers' AS feed, file_date, driverId AS id, CAST(sum(n) AS BIGINT) AS listings, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT *, count(*) AS n FROM drivers WHERE driverId IS NOT NULL GROUP BY ALL)
GROUP BY file_date, driverId HAVING sum(n) >= 2
