-- The procedure table, without its row numbers.
-- uses: person_keys, visit_keys, standard_codes
SELECT person_id, visit_occurrence_id, patient, encounter, coalesce(concept_id, 0) AS procedure_concept_id,
       start_time::DATE AS procedure_date, 32817::BIGINT AS procedure_type_concept_id,
       code AS procedure_source_value, procedure_concept_id AS procedure_source_concept_id
FROM patient_procedures JOIN person_keys USING (patient) LEFT JOIN visit_keys USING (encounter)
LEFT JOIN (FROM standard_codes WHERE vocabulary_id = 'SNOMED') USING (code)
