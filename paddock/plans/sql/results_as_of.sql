-- All results as known on 2021-04-18: latest rows per race, newest snapshots.
WITH r AS (
    SELECT * FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId) AS fd FROM results WHERE file_date <= '2021-04-18')
    WHERE file_date = fd
),
ra AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races WHERE file_date <= '2021-04-18')),
ci AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits WHERE file_date <= '2021-04-18')),
co AS (SELECT * FROM constructors WHERE file_date = (SELECT max(file_date) FROM constructors WHERE file_date <= '2021-04-18')),
d AS (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers WHERE file_date <= '2021-04-18'))
SELECT ra.year AS race_year, ra.name AS race_name,
       CASE WHEN regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') END AS race_date,
       ci.location AS circuit_location, d.name.forename || ' ' || d.name.surname AS driver_name,
       d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team,
       r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position, r.file_date, r.raceId AS race_id
FROM r JOIN ra ON ra.raceId = r.raceId JOIN ci ON ci.circuitId = ra.circuitId
JOIN co ON co.constructorId = r.constructorId JOIN d ON d.driverId = r.driverId
