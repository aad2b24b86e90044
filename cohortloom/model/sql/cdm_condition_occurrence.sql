-- The condition table, without its row numbers.
-- uses: person_keys, visit_keys, standard_codes
SELECT person_id, visit_occurrence_id, patient, encounter, coalesce(concept_id, 0) AS condition_concept_id,
       start_date AS condition_start_date, stop_date AS condition_end_date,
       32817::BIGINT AS condition_type_concept_id, 0::BIGINT AS condition_status_concept_id,
       code AS condition_source_value, condition_concept_id AS condition_source_concept_id
FROM conditions JOIN person_keys USING (patient) LEFT JOIN visit_keys USING (encounter)
LEFT JOIN (FROM standard_codes WHERE vocabulary_id = 'SNOMED') USING (code)
