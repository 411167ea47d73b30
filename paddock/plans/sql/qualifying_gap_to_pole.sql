-- Each qualifying entry's best session time and its gap to the pole sitter's.
WITH fr AS (
    SELECT r.* FROM qualifying r
    JOIN (SELECT raceId, max(file_date) AS fd FROM qualifying GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
sessions AS (SELECT row_number() OVER () AS k, * FROM fr WHERE qualifyId IS NOT NULL),
read AS (SELECT k, min(CAST(split_part(t, ':', 1) AS BIGINT) * 60000 + CAST(replace(split_part(t, ':', 2), '.', '') AS BIGINT)) AS best_ms
         FROM (SELECT k, unnest([q1, q2, q3]) AS t FROM sessions)
         WHERE regexp_full_match(t, '[0-9]{1,9}:[0-5][0-9]\.[0-9]{3}') GROUP BY k),
best AS (SELECT s.*, best_ms FROM sessions s LEFT JOIN read USING (k))
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, position, best_ms, pole_ms, best_ms - pole_ms AS gap_ms
FROM best LEFT JOIN (SELECT raceId, min(best_ms) AS pole_ms FROM best WHERE position = 1 GROUP BY raceId) USING (raceId)
