-- What is left of each model and vocabulary table when only the cohort and the concepts that it needs are kept.
-- uses: cdm_person, cdm_observation_period, cdm_death, cdm_visit_occurrence, cdm_condition_occurrence
-- uses: cdm_drug_exposure, cdm_measurement, cdm_procedure_occurrence, cdm_observation
-- uses: core_table_names, disease_cohort, resolve_concept_sets
WITH model(table_name, patient, visit, concepts) AS (
    SELECT 'person', patient, NULL, list_value(*COLUMNS('concept_id$')) FROM cdm_person
    UNION ALL SELECT 'observation_period', patient, NULL, [period_type_concept_id] FROM cdm_observation_period
    UNION ALL SELECT 'death', patient, NULL, [death_type_concept_id] FROM cdm_death
    UNION ALL SELECT 'visit_occurrence', patient, visit_occurrence_id, list_value(*COLUMNS('concept_id$'))
    FROM cdm_visit_occurrence
    UNION ALL SELECT 'condition_occurrence', patient, visit_occurrence_id, list_value(*COLUMNS('concept_id$'))
    FROM cdm_condition_occurrence
    UNION ALL SELECT 'drug_exposure', patient, visit_occurrence_id, list_value(*COLUMNS('concept_id$'))
    FROM cdm_drug_exposure
    UNION ALL SELECT 'measurement', patient, visit_occurrence_id, list_value(*COLUMNS('concept_id$'))
    FROM cdm_measurement
    UNION ALL SELECT 'procedure_occurrence', patient, visit_occurrence_id, list_value(*COLUMNS('concept_id$'))
    FROM cdm_procedure_occurrence
    UNION ALL SELECT 'observation', patient, visit_occurrence_id, list_value(*COLUMNS('concept_id$'))
    FROM cdm_observation
), kept AS (
    FROM model WHERE patient IN (SELECT patient FROM disease_cohort)
), needed AS (
    SELECT unnest(concepts) FROM kept UNION SELECT concept_id FROM resolve_concept_sets
), kept_concepts AS (
    SELECT concept_id FROM concept
    WHERE concept_id IN (FROM needed)
       OR concept_id IN (SELECT ancestor_concept_id FROM concept_ancestor WHERE descendant_concept_id IN (FROM needed))
), links(table_name, one, other) AS (
    SELECT 'concept', concept_id, concept_id FROM concept
    UNION ALL SELECT 'concept_ancestor', ancestor_concept_id, descendant_concept_id FROM concept_ancestor
    UNION ALL SELECT 'concept_relationship', concept_id_1, concept_id_2 FROM concept_relationship
)
SELECT table_name, (SELECT count(*) FROM model WHERE model.table_name = names.table_name) AS n_before,
       count(patient) AS n_rows, count(DISTINCT patient) AS n_persons,
       count(*) FILTER (WHERE visit IN (SELECT visit FROM kept WHERE table_name = 'visit_occurrence')) AS n_with_visit
FROM core_table_names names LEFT JOIN kept USING (table_name)
GROUP BY names.table_name
UNION ALL
SELECT table_name, count(one), count(*) FILTER (WHERE one IN (FROM kept_concepts) AND other IN (FROM kept_concepts)),
       0, 0
FROM unnest(['concept', 'concept_ancestor', 'concept_relationship']) names(table_name) LEFT JOIN links USING (table_name)
GROUP BY names.table_name
