-- Unclassified cars per season by status text.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
pairs AS (SELECT DISTINCT raceId AS race_id, year AS race_year FROM lr WHERE raceId IS NOT NULL AND year IS NOT NULL)
SELECT p.race_year, r.positionText AS position_text, CAST(count(*) AS BIGINT) AS row_count
FROM fr r JOIN pairs p ON p.race_id = r.raceId
WHERE r.positionText IS NOT NULL AND NOT regexp_full_match(r.positionText, '[0-9]+')
GROUP BY p.race_year, r.positionText
