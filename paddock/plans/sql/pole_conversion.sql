-- Per season, races with a pole and how many the pole sitter won.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
pairs AS (SELECT DISTINCT raceId AS race_id, year AS race_year FROM lr WHERE raceId IS NOT NULL AND year IS NOT NULL)
SELECT race_year, poles, pole_wins, CAST(pole_wins AS DOUBLE) / poles AS conversion
FROM (SELECT p.race_year, CAST(count(DISTINCT r.raceId) AS BIGINT) AS poles,
             CAST(count(DISTINCT CASE WHEN r.position = 1 THEN r.raceId END) AS BIGINT) AS pole_wins
      FROM fr r JOIN pairs p ON p.race_id = r.raceId WHERE r.grid = 1 GROUP BY p.race_year)
