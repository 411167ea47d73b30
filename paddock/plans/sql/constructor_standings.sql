-- Season constructor standings over the final wide results: points, then wins.
WITH j AS (
    SELECT ra.year AS race_year, ra.name AS race_name,
           CASE WHEN regexp_full_match(ra.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_strptime(CAST(ra.date AS VARCHAR) || ' ' || ra.time, '%Y-%m-%d %H:%M:%S') END AS race_date,
           ci.location AS circuit_location,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team,
           r.grid, r.fastestLap AS fastest_lap, r.time AS race_time, r.points, r.position,
           r.file_date, r.raceId AS race_id
    FROM results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
    JOIN constructors co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
),
rr AS (
    SELECT j.* FROM j
    JOIN (SELECT race_id, max(file_date) AS fd FROM j GROUP BY race_id) m
      ON j.race_id = m.race_id AND j.file_date = m.fd
)
SELECT team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC NULLS LAST) AS INTEGER) AS rank,
       race_year
FROM (SELECT race_year, team, sum(CAST(points AS DOUBLE)) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM rr GROUP BY race_year, team)
