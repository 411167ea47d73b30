-- Rows per race of the final processed results.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
)
SELECT raceId AS race_id, CAST(count(*) AS BIGINT) AS row_count
FROM fr GROUP BY raceId ORDER BY race_id DESC NULLS LAST
