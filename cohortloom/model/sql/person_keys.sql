-- The key of each patient id.
SELECT id AS patient, row_number() OVER (ORDER BY md5('0:' || id), id) AS person_id
FROM (SELECT DISTINCT id FROM patients)
