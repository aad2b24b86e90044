-- Every member with every comorbidity: whether they have it, and since when.
-- uses: disease_cohort, study_comorbidities, snomed_codes_under, merged_patients
WITH onsets AS (
    SELECT patient, comorbidity, min(start_date) AS onset, true AS has_it
    FROM conditions JOIN snomed_codes_under USING (code) JOIN study_comorbidities ON snomed_code = root_code
    GROUP BY patient, comorbidity
)
SELECT *
FROM (SELECT *, unnest((SELECT list(comorbidity) FROM study_comorbidities)) AS comorbidity FROM disease_cohort)
JOIN study_comorbidities USING (comorbidity)
JOIN merged_patients USING (patient)
LEFT JOIN onsets USING (patient, comorbidity)
