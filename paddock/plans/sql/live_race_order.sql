-- Running order of every race by laps, then time, from its latest delivery.
WITH l AS (
    SELECT raceId, driverId, lap, min(milliseconds) AS ms
    FROM (SELECT *, max(file_date) OVER (PARTITION BY raceId) AS fd FROM lap_times)
    WHERE file_date = fd AND raceId IS NOT NULL AND driverId IS NOT NULL AND lap >= 1 AND milliseconds IS NOT NULL
    GROUP BY ALL
),
t AS (SELECT raceId, driverId, count(*) AS laps, CAST(sum(ms) AS BIGINT) AS elapsed FROM l GROUP BY ALL)
SELECT raceId AS race_id, driverId AS driver_id, rank() OVER w AS running_order, laps, elapsed AS elapsed_ms,
       first(laps) OVER w - laps AS laps_down,
       CASE WHEN first(laps) OVER w = laps THEN elapsed - first(elapsed) OVER w END AS gap_ms
FROM t WINDOW w AS (PARTITION BY raceId ORDER BY laps DESC, elapsed)
