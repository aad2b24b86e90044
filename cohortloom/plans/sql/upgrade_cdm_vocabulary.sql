-- The stored events per table, old concept, and concept in the next release.
-- uses: cdm_condition_occurrence, cdm_drug_exposure, cdm_measurement, cdm_procedure_occurrence, cdm_observation
-- uses: load_concepts
WITH events(table_name, vocabulary_id, patient, code, old_concept_id) AS (
    SELECT 'condition_occurrence', 'SNOMED', patient, condition_source_value, condition_concept_id
    FROM cdm_condition_occurrence
    UNION ALL SELECT 'procedure_occurrence', 'SNOMED', patient, procedure_source_value, procedure_concept_id
    FROM cdm_procedure_occurrence
    UNION ALL SELECT 'drug_exposure', 'RxNorm', patient, drug_source_value, drug_concept_id
    FROM cdm_drug_exposure
    UNION ALL SELECT 'measurement', 'LOINC', patient, measurement_source_value, measurement_concept_id
    FROM cdm_measurement
    UNION ALL SELECT 'observation', 'LOINC', patient, observation_source_value, observation_concept_id
    FROM cdm_observation
), candidates AS (
    SELECT vocabulary_id, concept_code AS code, list(concept_id) AS ids
    FROM load_concepts WHERE standard_concept = 'S' AND concept_id IS NOT NULL GROUP BY ALL
)
SELECT table_name, old_concept_id,
       if(list_contains(ids, old_concept_id), old_concept_id, coalesce(list_min(ids), 0)) AS new_concept_id,
       count(*) AS n_rows, count(DISTINCT patient) AS n_persons
FROM events LEFT JOIN candidates USING (vocabulary_id, code)
GROUP BY ALL
