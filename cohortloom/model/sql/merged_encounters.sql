-- One row per encounter id, with each column's least value, if its patient is known.
SELECT id AS encounter, min(patient) AS patient, min(start_time) AS start_time, min(stop_time) AS stop_time,
       min(payer) AS payer, min(encounterclass) AS encounterclass, min(code) AS code,
       min(total_claim_cost) AS total_claim_cost, min(payer_coverage) AS payer_coverage
FROM encounters
GROUP BY id
HAVING min(encounters.patient) IN (SELECT id FROM patients)
