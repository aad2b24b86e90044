-- The rows and persons of each derived table.
-- uses: source_to_standard_vocab_map, source_to_source_vocab_map, source_to_concept_map, concept_counts
-- uses: cdm_location, cdm_care_site, cdm_provider, cdm_visit_detail, cdm_device_exposure
-- uses: cdm_payer_plan_period, cdm_cost, cdm_drug_era, cdm_dose_era, cdm_condition_era
SELECT 'visit_detail' AS table_name, count(*) AS n_rows, count(DISTINCT patient) AS n_persons FROM cdm_visit_detail
UNION ALL SELECT 'device_exposure', count(*), count(DISTINCT patient) FROM cdm_device_exposure
UNION ALL SELECT 'payer_plan_period', count(*), count(DISTINCT patient) FROM cdm_payer_plan_period
UNION ALL SELECT 'cost', count(*), count(DISTINCT patient) FROM cdm_cost
UNION ALL SELECT 'drug_era', count(*), count(DISTINCT patient) FROM cdm_drug_era
UNION ALL SELECT 'dose_era', count(*), count(DISTINCT patient) FROM cdm_dose_era
UNION ALL SELECT 'condition_era', count(*), count(DISTINCT patient) FROM cdm_condition_era
UNION ALL SELECT 'location', count(*), NULL FROM cdm_location
UNION ALL SELECT 'care_site', count(*), NULL FROM cdm_care_site
UNION ALL SELECT 'provider', count(*), NULL FROM cdm_provider
UNION ALL SELECT 'concept_counts', count(*), NULL FROM concept_counts
UNION ALL SELECT 'source_to_concept_map', count(*), NULL FROM source_to_concept_map
UNION ALL SELECT 'source_to_source_vocab_map', count(*), NULL FROM source_to_source_vocab_map
UNION ALL SELECT 'source_to_standard_vocab_map', count(*), NULL FROM source_to_standard_vocab_map
