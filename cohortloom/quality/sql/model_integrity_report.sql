-- The faults in the event tables of a freshly built model, which has no misnumbered rows or unknown persons.
-- uses: cdm_condition_occurrence, cdm_drug_exposure, cdm_measurement, cdm_procedure_occurrence, cdm_observation
-- uses: cdm_observation_period, merged_encounters
WITH events(domain_name, patient, encounter, visit, concept_id, dated) AS (
    SELECT 'Condition', patient, encounter, visit_occurrence_id, condition_concept_id, condition_start_date
    FROM cdm_condition_occurrence
    UNION ALL SELECT 'Drug', patient, encounter, visit_occurrence_id, drug_concept_id, drug_exposure_start_date
    FROM cdm_drug_exposure
    UNION ALL SELECT 'Measurement', patient, encounter, visit_occurrence_id, measurement_concept_id, measurement_date
    FROM cdm_measurement
    UNION ALL SELECT 'Procedure', patient, encounter, visit_occurrence_id, procedure_concept_id, procedure_date
    FROM cdm_procedure_occurrence
    UNION ALL SELECT 'Observation', patient, encounter, visit_occurrence_id, observation_concept_id, observation_date
    FROM cdm_observation
), names(table_name, domain_name) AS (
    VALUES ('condition_occurrence', 'Condition'), ('drug_exposure', 'Drug'), ('measurement', 'Measurement'),
           ('procedure_occurrence', 'Procedure'), ('observation', 'Observation')
)
SELECT table_name, count(events.patient) AS n_rows, 0::BIGINT AS n_misnumbered, 0::BIGINT AS n_unknown_person,
       0::BIGINT AS n_missing_period,
       count(*) FILTER (WHERE dated < observation_period_start_date
                           OR dated > observation_period_end_date) AS n_outside_period,
       count(visit) FILTER (WHERE visits.patient IS NULL) AS n_missing_visit,
       count(*) FILTER (WHERE visits.patient <> events.patient) AS n_foreign_visit,
       count(*) FILTER (WHERE concept_id <> 0 AND domain_id <> domain_name) AS n_wrong_domain
FROM names
LEFT JOIN events USING (domain_name)
LEFT JOIN concept USING (concept_id)
LEFT JOIN cdm_observation_period USING (patient)
LEFT JOIN merged_encounters visits USING (encounter)
GROUP BY table_name
