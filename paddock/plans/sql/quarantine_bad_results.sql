-- Results rows without an identifying id, with the first failing check.
WITH tagged AS (SELECT *, CASE WHEN resultId IS NULL THEN 'null result id' WHEN raceId IS NULL THEN 'null race id'
                         WHEN driverId IS NULL THEN 'null driver id' WHEN constructorId IS NULL THEN 'null constructor id' END AS reason
           FROM results)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, grid,
       position, positionText AS position_text, positionOrder AS position_order, points, laps, time, milliseconds,
       fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed,
       statusId AS status_id, file_date, reason
FROM tagged WHERE reason IS NOT NULL
