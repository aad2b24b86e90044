-- The members' marker results.
-- uses: disease_cohort, measured_observations, standard_codes
WITH markers AS (
    SELECT code, marker, min(concept_id) AS measurement_concept_id
    FROM (VALUES ('C-reactive protein', '1988-5'), ('Erythrocyte sedimentation rate', '4537-7')) listed(marker, code)
    JOIN standard_codes USING (code) WHERE vocabulary_id = 'LOINC' GROUP BY ALL
)
SELECT measurement_concept_id, patient, obs_time::DATE AS measurement_date,
       (measurement_date - index_date)::INT AS days_from_index, value_as_number, marker
FROM measured_observations JOIN markers USING (code) JOIN disease_cohort USING (patient)
