-- The whole driver standings after every delivery, each compared with those of the delivery before.
WITH written AS (
    SELECT r.raceId, r.file_date, ra.year AS race_year, d.name.forename || ' ' || d.name.surname AS driver_name,
           d.nationality AS driver_nationality, co.name AS team, r.points, r.position
    FROM results r
    JOIN races ra ON ra.raceId = r.raceId AND ra.file_date = r.file_date
    JOIN circuits ci ON ci.circuitId = ra.circuitId AND ci.file_date = r.file_date
    JOIN constructors co ON co.constructorId = r.constructorId AND co.file_date = r.file_date
    JOIN drivers d ON d.driverId = r.driverId AND d.file_date = r.file_date),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT file_date AS day FROM written)),
last AS (SELECT n, raceId, max(file_date) AS file_date FROM days JOIN written ON file_date <= day GROUP BY ALL),
totals AS (
    SELECT n, race_year, driver_name, driver_nationality, team,
           sum(CAST(points AS DOUBLE)) AS total_points, count(*) FILTER (WHERE position = 1) AS wins
    FROM last JOIN written USING (raceId, file_date) GROUP BY ALL),
standings AS (
    SELECT *, CAST(rank() OVER (PARTITION BY n, race_year ORDER BY wins DESC, total_points DESC NULLS LAST) AS INTEGER) AS rank,
           true AS there FROM totals),
compared AS (
    SELECT coalesce(new.n, old.n + 1) AS n,
           CASE WHEN new.there THEN new.race_year ELSE old.race_year END AS race_year,
           CASE WHEN new.there THEN new.driver_name ELSE old.driver_name END AS driver_name,
           CASE WHEN new.there THEN new.driver_nationality ELSE old.driver_nationality END AS driver_nationality,
           CASE WHEN new.there THEN new.team ELSE old.team END AS team,
           CASE WHEN old.there IS NULL THEN 'insert' WHEN new.there IS NULL THEN 'delete'
                WHEN (new.total_points, new.wins, new.rank) IS DISTINCT FROM (old.total_points, old.wins, old.rank) THEN 'update'
           END AS change, new.total_points, new.wins, new.rank
    FROM standings new FULL JOIN standings old
      ON new.n = old.n + 1 AND new.race_year IS NOT DISTINCT FROM old.race_year
     AND new.driver_name IS NOT DISTINCT FROM old.driver_name
     AND new.driver_nationality IS NOT DISTINCT FROM old.driver_nationality AND new.team IS NOT DISTINCT FROM old.team)
SELECT day AS file_date, race_year, driver_name, driver_nationality, team, change, total_points, wins, rank
FROM compared JOIN days USING (n) WHERE change IS NOT NULL
