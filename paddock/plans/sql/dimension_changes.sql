-- Ids added, removed and changed between consecutive snapshots of each dimension.
SELECT 'circuits' AS feed, ch.file_date,
       CAST((SELECT count(*) FROM (SELECT DISTINCT circuitId FROM circuits c WHERE c.file_date = ch.file_date) x
             WHERE NOT EXISTS (SELECT 1 FROM circuits p WHERE p.file_date = ch.prev AND p.circuitId IS NOT DISTINCT FROM x.circuitId)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM (SELECT DISTINCT circuitId FROM circuits p WHERE p.file_date = ch.prev) x
             WHERE NOT EXISTS (SELECT 1 FROM circuits c WHERE c.file_date = ch.file_date AND c.circuitId IS NOT DISTINCT FROM x.circuitId)) AS BIGINT) AS removed,
       CAST((SELECT count(*) FROM (
             SELECT DISTINCT circuitId FROM (
               (SELECT * EXCLUDE (file_date) FROM circuits WHERE file_date = ch.file_date
                EXCEPT SELECT * EXCLUDE (file_date) FROM circuits WHERE file_date = ch.prev)
               UNION ALL
               (SELECT * EXCLUDE (file_date) FROM circuits WHERE file_date = ch.prev
                EXCEPT SELECT * EXCLUDE (file_date) FROM circuits WHERE file_date = ch.file_date)) diff) x
             WHERE EXISTS (SELECT 1 FROM circuits c WHERE c.file_date = ch.file_date AND c.circuitId IS NOT DISTINCT FROM x.circuitId)
               AND EXISTS (SELECT 1 FROM circuits p WHERE p.file_date = ch.prev AND p.circuitId IS NOT DISTINCT FROM x.circuitId)) AS BIGINT) AS changed
FROM (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM (SELECT DISTINCT file_date FROM circuits)) ch
WHERE ch.prev IS NOT NULL
UNION ALL
SELECT 'races' AS feed, ch.file_date,
       CAST((SELECT count(*) FROM (SELECT DISTINCT raceId FROM races c WHERE c.file_date = ch.file_date) x
             WHERE NOT EXISTS (SELECT 1 FROM races p WHERE p.file_date = ch.prev AND p.raceId IS NOT DISTINCT FROM x.raceId)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM (SELECT DISTINCT raceId FROM races p WHERE p.file_date = ch.prev) x
             WHERE NOT EXISTS (SELECT 1 FROM races c WHERE c.file_date = ch.file_date AND c.raceId IS NOT DISTINCT FROM x.raceId)) AS BIGINT) AS removed,
       CAST((SELECT count(*) FROM (
             SELECT DISTINCT raceId FROM (
               (SELECT * EXCLUDE (file_date) FROM races WHERE file_date = ch.file_date
                EXCEPT SELECT * EXCLUDE (file_date) FROM races WHERE file_date = ch.prev)
               UNION ALL
               (SELECT * EXCLUDE (file_date) FROM races WHERE file_date = ch.prev
                EXCEPT SELECT * EXCLUDE (file_date) FROM races WHERE file_date = ch.file_date)) diff) x
             WHERE EXISTS (SELECT 1 FROM races c WHERE c.file_date = ch.file_date AND c.raceId IS NOT DISTINCT FROM x.raceId)
               AND EXISTS (SELECT 1 FROM races p WHERE p.file_date = ch.prev AND p.raceId IS NOT DISTINCT FROM x.raceId)) AS BIGINT) AS changed
FROM (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM (SELECT DISTINCT file_date FROM races)) ch
WHERE ch.prev IS NOT NULL
UNION ALL
SELECT 'constructors' AS feed, ch.file_date,
       CAST((SELECT count(*) FROM (SELECT DISTINCT constructorId FROM constructors c WHERE c.file_date = ch.file_date) x
             WHERE NOT EXISTS (SELECT 1 FROM constructors p WHERE p.file_date = ch.prev AND p.constructorId IS NOT DISTINCT FROM x.constructorId)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM (SELECT DISTINCT constructorId FROM constructors p WHERE p.file_date = ch.prev) x
             WHERE NOT EXISTS (SELECT 1 FROM constructors c WHERE c.file_date = ch.file_date AND c.constructorId IS NOT DISTINCT FROM x.constructorId)) AS BIGINT) AS removed,
       CAST((SELECT count(*) FROM (
             SELECT DISTINCT constructorId FROM (
               (SELECT * EXCLUDE (file_date) FROM constructors WHERE file_date = ch.file_date
                EXCEPT SELECT * EXCLUDE (file_date) FROM constructors WHERE file_date = ch.prev)
               UNION ALL
               (SELECT * EXCLUDE (file_date) FROM constructors WHERE file_date = ch.prev
                EXCEPT SELECT * EXCLUDE (file_date) FROM constructors WHERE file_date = ch.file_date)) diff) x
             WHERE EXISTS (SELECT 1 FROM constructors c WHERE c.file_date = ch.file_date AND c.constructorId IS NOT DISTINCT FROM x.constructorId)
               AND EXISTS (SELECT 1 FROM constructors p WHERE p.file_date = ch.prev AND p.constructorId IS NOT DISTINCT FROM x.constructorId)) AS BIGINT) AS changed
FROM (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM (SELECT DISTINCT file_date FROM constructors)) ch
WHERE ch.prev IS NOT NULL
UNION ALL
SELECT 'drivers' AS feed, ch.file_date,
       CAST((SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers c WHERE c.file_date = ch.file_date) x
             WHERE NOT EXISTS (SELECT 1 FROM drivers p WHERE p.file_date = ch.prev AND p.driverId IS NOT DISTINCT FROM x.driverId)) AS BIGINT) AS added,
       CAST((SELECT count(*) FROM (SELECT DISTINCT driverId FROM drivers p WHERE p.file_date = ch.prev) x
             WHERE NOT EXISTS (SELECT 1 FROM drivers c WHERE c.file_date = ch.file_date AND c.driverId IS NOT DISTINCT FROM x.driverId)) AS BIGINT) AS removed,
       CAST((SELECT count(*) FROM (
             SELECT DISTINCT driverId FROM (
               (SELECT * EXCLUDE (file_date) FROM drivers WHERE file_date = ch.file_date
                EXCEPT SELECT * EXCLUDE (file_date) FROM drivers WHERE file_date = ch.prev)
               UNION ALL
               (SELECT * EXCLUDE (file_date) FROM drivers WHERE file_date = ch.prev
                EXCEPT SELECT * EXCLUDE (file_date) FROM drivers WHERE file_date = ch.file_date)) diff) x
             WHERE EXISTS (SELECT 1 FROM drivers c WHERE c.file_date = ch.file_date AND c.driverId IS NOT DISTINCT FROM x.driverId)
               AND EXISTS (SELECT 1 FROM drivers p WHERE p.file_date = ch.prev AND p.driverId IS NOT DISTINCT FROM x.driverId)) AS BIGINT) AS changed
FROM (SELECT file_date, lag(file_date) OVER (ORDER BY file_date) AS prev FROM (SELECT DISTINCT file_date FROM drivers)) ch
WHERE ch.prev IS NOT NULL
