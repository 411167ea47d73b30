-- Results rows each delivery's wide join would drop, by failing reference.
WITH rk AS (SELECT ra.raceId, ra.file_date,
              max(CASE WHEN ci.circuitId IS NOT NULL THEN 1 ELSE 0 END) AS circuit_ok
       FROM races ra LEFT JOIN (SELECT DISTINCT circuitId, file_date FROM circuits WHERE circuitId IS NOT NULL) ci
         ON ci.circuitId = ra.circuitId AND ci.file_date = ra.file_date
       WHERE ra.raceId IS NOT NULL GROUP BY ra.raceId, ra.file_date),
dk AS (SELECT DISTINCT driverId, file_date FROM drivers WHERE driverId IS NOT NULL),
ck AS (SELECT DISTINCT constructorId, file_date FROM constructors WHERE constructorId IS NOT NULL),
checked AS (
    SELECT r.file_date, rk.raceId IS NULL AS race_bad, dk.driverId IS NULL AS driver_bad,
           ck.constructorId IS NULL AS constructor_bad, rk.raceId IS NOT NULL AND rk.circuit_ok = 0 AS circuit_bad
    FROM results r
    LEFT JOIN rk ON rk.raceId = r.raceId AND rk.file_date = r.file_date
    LEFT JOIN dk ON dk.driverId = r.driverId AND dk.file_date = r.file_date
    LEFT JOIN ck ON ck.constructorId = r.constructorId AND ck.file_date = r.file_date
),
flags AS (
    SELECT file_date, 'race' AS reason FROM checked WHERE race_bad
    UNION ALL SELECT file_date, 'driver' FROM checked WHERE driver_bad
    UNION ALL SELECT file_date, 'constructor' FROM checked WHERE constructor_bad
    UNION ALL SELECT file_date, 'circuit' FROM checked WHERE circuit_bad
)
SELECT file_date, reason, CAST(count(*) AS BIGINT) AS row_count FROM flags GROUP BY file_date, reason
