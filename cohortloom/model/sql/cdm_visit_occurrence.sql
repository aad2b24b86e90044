-- The visit table.
-- uses: merged_encounters, person_keys, visit_keys, standard_codes
WITH targets AS (
    SELECT code, concept_id, coalesce(concept_id_2, concept_id) AS target
    FROM standard_codes LEFT JOIN concept_relationship ON concept_id_1 = concept_id AND relationship_id = 'Maps to'
    WHERE vocabulary_id = 'Visit'
)
SELECT visit_occurrence_id, person_id, encounter, patient,
       if(target IN (SELECT concept_id FROM standard_codes), target, 0) AS visit_concept_id,
       start_time::DATE AS visit_start_date, stop_time::DATE AS visit_end_date,
       32817::BIGINT AS visit_type_concept_id, code AS visit_source_value,
       coalesce(concept_id, 0) AS visit_source_concept_id
FROM merged_encounters
JOIN person_keys USING (patient) JOIN visit_keys USING (encounter) LEFT JOIN targets USING (code)
