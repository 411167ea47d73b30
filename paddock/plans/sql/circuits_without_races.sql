-- Circuits that held no race in 2019.
WITH lci AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
       lat AS latitude, lng AS longitude, alt AS altitude
FROM lci WHERE NOT EXISTS (SELECT 1 FROM lr WHERE lr.year = 2019 AND lr.circuitId = lci.circuitId)
