-- The rows and distinct known patients of each recorded code.
-- uses: known_patient_events
SELECT source_table, vocabulary_id, code, count(*) AS n_rows, count(DISTINCT patient) AS n_patients
FROM known_patient_events
WHERE code IS NOT NULL
GROUP BY ALL
