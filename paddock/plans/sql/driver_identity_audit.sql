-- Per driver id, its own points and what a search by its names finds.
WITH j AS (
    SELECT ra.year AS race_year, r.driverId AS driver_id,
           d.name.forename || ' ' || d.name.surname AS driver_name,
           d.nationality AS driver_nationality, co.name AS team, r.points, r.position, r.file_date, r.raceId AS race_id
    FROM results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
    JOIN constructors co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date
),
rr AS (
    SELECT j.* FROM j JOIN (SELECT race_id, max(file_date) AS fd FROM j GROUP BY race_id) m
      ON j.race_id = m.race_id AND j.file_date = m.fd
)
, own AS (
    SELECT driver_id, driver_name, sum(coalesce(CAST(points AS DOUBLE), 0)) AS own FROM rr GROUP BY ALL
)
SELECT a.driver_id, count(DISTINCT coalesce('=' || a.driver_name, '-')) AS names,
       count(DISTINCT b.driver_id) - 1 AS merged_with,
       (SELECT sum(own) FROM own o WHERE o.driver_id = a.driver_id) AS own_points, max(t.total) AS credited_points
FROM own a
JOIN own b ON a.driver_name IS NOT DISTINCT FROM b.driver_name
JOIN (SELECT driver_name, sum(own) AS total FROM own GROUP BY 1) t ON a.driver_name IS NOT DISTINCT FROM t.driver_name
GROUP BY a.driver_id
