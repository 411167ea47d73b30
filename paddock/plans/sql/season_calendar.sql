-- Every race of the newest snapshot with its circuit, in calendar order.
WITH lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
lci AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits))
SELECT lr.year AS race_year, lr.round, lr.raceId AS race_id, lr.name AS race_name,
       CASE WHEN regexp_full_match(lr.time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(CAST(lr.date AS VARCHAR) || ' ' || lr.time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       lci.name AS circuit_name, lci.country
FROM lr LEFT JOIN lci ON lci.circuitId = lr.circuitId
ORDER BY race_year NULLS LAST, round NULLS LAST, race_id NULLS LAST
