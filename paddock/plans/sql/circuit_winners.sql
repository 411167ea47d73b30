-- Wins per circuit and driver, ranked within the circuit.
WITH fr AS (
    SELECT r.* FROM results r
    JOIN (SELECT raceId, max(file_date) AS fd FROM results GROUP BY raceId) m
      ON r.raceId IS NOT DISTINCT FROM m.raceId AND r.file_date = m.fd
),
lr AS (SELECT * FROM races WHERE file_date = (SELECT max(file_date) FROM races)),
rc AS (SELECT DISTINCT raceId, circuitId FROM lr WHERE raceId IS NOT NULL AND circuitId IS NOT NULL)
SELECT circuit_id, driver_id, wins, CAST(rank() OVER (PARTITION BY circuit_id ORDER BY wins DESC) AS INTEGER) AS rank
FROM (SELECT rc.circuitId AS circuit_id, r.driverId AS driver_id, CAST(count(DISTINCT r.raceId) AS BIGINT) AS wins
      FROM fr r JOIN rc ON rc.raceId = r.raceId WHERE r.position = 1 AND r.driverId IS NOT NULL
      GROUP BY rc.circuitId, r.driverId)
