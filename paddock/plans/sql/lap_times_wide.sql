-- Every timed lap with season, race name and driver name.
WITH flt AS (
    SELECT l.* FROM lap_times l
    JOIN (SELECT raceId, max(file_date) AS fd FROM lap_times GROUP BY raceId) m
      ON l.raceId IS NOT DISTINCT FROM m.raceId AND l.file_date = m.fd
),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
ld AS (SELECT * FROM drivers WHERE file_date = (SELECT max(file_date) FROM drivers))
SELECT flt.raceId AS race_id, lr.year AS race_year, lr.name AS race_name, flt.driverId AS driver_id,
       ld.name.forename || ' ' || ld.name.surname AS driver_name, flt.lap, flt.position, flt.milliseconds
FROM flt JOIN lr ON lr.raceId = flt.raceId JOIN ld ON ld.driverId = flt.driverId
