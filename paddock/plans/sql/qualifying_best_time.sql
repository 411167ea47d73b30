-- Sessions that read as M:SS.mmm and the best of them per qualifying row.
WITH fq AS (
    SELECT q.* FROM qualifying q
    JOIN (SELECT raceId, max(file_date) AS fd FROM qualifying GROUP BY raceId) m
      ON q.raceId IS NOT DISTINCT FROM m.raceId AND q.file_date = m.fd
)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, position,
       CAST((CASE WHEN regexp_full_match(q1, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END) IS NOT NULL AS INTEGER) + CAST((CASE WHEN regexp_full_match(q2, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END) IS NOT NULL AS INTEGER)
         + CAST((CASE WHEN regexp_full_match(q3, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END) IS NOT NULL AS INTEGER) AS sessions,
       least(CASE WHEN regexp_full_match(q1, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q1, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END, CASE WHEN regexp_full_match(q2, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q2, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END, CASE WHEN regexp_full_match(q3, '([0-9]+):([0-5][0-9])\.([0-9]{3})') THEN TRY_CAST(regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 2) AS BIGINT) * 1000 + CAST(regexp_extract(q3, '^([0-9]+):([0-5][0-9])\.([0-9]{3})$', 3) AS BIGINT) END) AS best_ms
FROM fq WHERE qualifyId IS NOT NULL
