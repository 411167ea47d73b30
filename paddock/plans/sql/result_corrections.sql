-- Drivers whose position or points differ from the previous delivery of the same race.
WITH best AS (SELECT raceId, file_date, driverId, min(position) AS position, max(points) AS points FROM results
              WHERE raceId IS NOT NULL AND driverId IS NOT NULL GROUP BY ALL),
steps AS (SELECT raceId, file_date, lag(file_date) OVER (PARTITION BY raceId ORDER BY file_date) AS earlier
          FROM (SELECT DISTINCT raceId, file_date FROM best)),
new AS (SELECT b.* FROM best b JOIN steps USING (raceId, file_date) WHERE earlier IS NOT NULL),
old AS (SELECT s.raceId, s.file_date, b.driverId, b.position, b.points FROM steps s JOIN best b ON b.raceId = s.raceId AND b.file_date = s.earlier)
SELECT raceId AS race_id, file_date, driverId AS driver_id,
       CASE WHEN old.raceId IS NULL THEN 'added' WHEN new.raceId IS NULL THEN 'removed' ELSE 'changed' END AS change,
       old.position AS old_position, new.position AS new_position, old.points AS old_points, new.points AS new_points
FROM old FULL JOIN new USING (raceId, file_date, driverId)
WHERE old.raceId IS NULL OR new.raceId IS NULL OR old.position IS DISTINCT FROM new.position OR old.points IS DISTINCT FROM new.points
