-- The drug exposure table, without its row numbers.
-- uses: person_keys, visit_keys, standard_codes
SELECT person_id, visit_occurrence_id, patient, encounter, coalesce(concept_id, 0) AS drug_concept_id,
       start_time::DATE AS drug_exposure_start_date, stop_time::DATE AS drug_exposure_end_date,
       32817::BIGINT AS drug_type_concept_id, code AS drug_source_value, drug_concept_id AS drug_source_concept_id
FROM medications JOIN person_keys USING (patient) LEFT JOIN visit_keys USING (encounter)
LEFT JOIN (FROM standard_codes WHERE vocabulary_id = 'RxNorm') USING (code)
