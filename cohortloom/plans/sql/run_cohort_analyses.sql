-- The summary of the four results.
-- uses: comorbidity_prevalence, stored_progression, treatment_exposures, time_to_first_treatment
SELECT result, label, count(*) AS n_rows, count(DISTINCT patient) AS n_persons, sum(days)::BIGINT AS sum_days
FROM (
    SELECT 'disease_progression', marker, patient, days_from_index FROM stored_progression
    UNION ALL SELECT 'treatment_exposures', ingredient, patient, days_from_index FROM treatment_exposures
    UNION ALL SELECT 'time_to_first_treatment', first_agent, patient, days_from_index FROM time_to_first_treatment
) AS written(result, label, patient, days)
GROUP BY ALL
UNION ALL
SELECT 'comorbidity_prevalence', comorbidity, 1, n_with, NULL FROM comorbidity_prevalence
