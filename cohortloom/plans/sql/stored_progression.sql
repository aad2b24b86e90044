-- The members' marker results as a model stores them: once for each concept of their unit.
-- uses: disease_cohort, disease_progression, cdm_measurement
SELECT patient, marker, measurement_date - index_date AS days_from_index
FROM cdm_measurement
JOIN disease_cohort USING (patient)
JOIN (SELECT DISTINCT measurement_concept_id, marker FROM disease_progression) USING (measurement_concept_id)
