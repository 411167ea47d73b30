-- Circuits used in 2019 with their races.
WITH lci AS (SELECT * FROM circuits WHERE file_date = (SELECT max(file_date) FROM circuits)),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races))
SELECT lci.name AS circuit_name, lci.location, lci.country, lr.name AS race_name, lr.round
FROM lci JOIN lr ON lci.circuitId = lr.circuitId WHERE lr.year = 2019
