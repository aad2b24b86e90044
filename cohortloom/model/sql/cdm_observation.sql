-- The observation table, without its row numbers.
-- uses: person_keys, visit_keys, standard_codes
SELECT person_id, visit_occurrence_id, patient, encounter, coalesce(concept_id, 0) AS observation_concept_id,
       obs_time::DATE AS observation_date, 32817::BIGINT AS observation_type_concept_id,
       obs_value AS value_as_string, NULL::DOUBLE AS value_as_number, coalesce(unit, 0) AS unit_concept_id,
       code AS observation_source_value, observation_concept_id AS observation_source_concept_id
FROM observations JOIN person_keys USING (patient) LEFT JOIN visit_keys USING (encounter)
LEFT JOIN (FROM standard_codes WHERE vocabulary_id = 'LOINC') USING (code)
LEFT JOIN (SELECT code AS units, concept_id AS unit FROM standard_codes WHERE vocabulary_id = 'UCUM') USING (units)
WHERE obs_type IN ('text', 'string', 'social-history')
