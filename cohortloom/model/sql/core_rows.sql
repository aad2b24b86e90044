-- Every row of the core model, cut down to its patient, main concept, visit link and date.
-- uses: cdm_person, cdm_observation_period, cdm_death, cdm_visit_occurrence, cdm_condition_occurrence
-- uses: cdm_drug_exposure, cdm_measurement, cdm_procedure_occurrence, cdm_observation
SELECT table_name, patient, concept_id, visit IS NOT NULL AS has_visit, dated
FROM (
    SELECT 'person', patient, gender_concept_id, NULL, birth_datetime::DATE FROM cdm_person
    UNION ALL SELECT 'observation_period', patient, NULL, NULL, observation_period_start_date
    FROM cdm_observation_period
    UNION ALL SELECT 'death', patient, NULL, NULL, death_date FROM cdm_death
    UNION ALL SELECT 'visit_occurrence', patient, visit_concept_id, visit_occurrence_id, visit_start_date
    FROM cdm_visit_occurrence
    UNION ALL SELECT 'condition_occurrence', patient, condition_concept_id, visit_occurrence_id, condition_start_date
    FROM cdm_condition_occurrence
    UNION ALL SELECT 'drug_exposure', patient, drug_concept_id, visit_occurrence_id, drug_exposure_start_date
    FROM cdm_drug_exposure
    UNION ALL SELECT 'measurement', patient, measurement_concept_id, visit_occurrence_id, measurement_date
    FROM cdm_measurement
    UNION ALL SELECT 'procedure_occurrence', patient, procedure_concept_id, visit_occurrence_id, procedure_date
    FROM cdm_procedure_occurrence
    UNION ALL SELECT 'observation', patient, observation_concept_id, visit_occurrence_id, observation_date
    FROM cdm_observation
) AS model(table_name, patient, concept_id, visit, dated)
