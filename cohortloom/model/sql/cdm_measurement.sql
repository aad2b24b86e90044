-- The measurement table, without its row numbers.
-- uses: measured_observations, person_keys, visit_keys, standard_codes
SELECT person_id, visit_occurrence_id, patient, encounter, coalesce(concept_id, 0) AS measurement_concept_id,
       obs_time::DATE AS measurement_date, 32817::BIGINT AS measurement_type_concept_id, value_as_number,
       coalesce(unit, 0) AS unit_concept_id, code AS measurement_source_value,
       measurement_concept_id AS measurement_source_concept_id
FROM measured_observations JOIN person_keys USING (patient) LEFT JOIN visit_keys USING (encounter)
LEFT JOIN (FROM standard_codes WHERE vocabulary_id = 'LOINC') USING (code)
LEFT JOIN (SELECT code AS units, concept_id AS unit FROM standard_codes WHERE vocabulary_id = 'UCUM') USING (units)
