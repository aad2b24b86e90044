-- The records and persons of each concept in each event table.
-- uses: known_patient_events, standard_codes
SELECT table_name, coalesce(concept_id, 0) AS concept_id, count(*) AS n_records,
       count(DISTINCT patient) AS n_persons
FROM known_patient_events LEFT JOIN standard_codes USING (vocabulary_id, code)
GROUP BY ALL
