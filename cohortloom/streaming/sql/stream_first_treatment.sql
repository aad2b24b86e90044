-- Every member with the first treatment, if any.
-- uses: disease_cohort, time_to_first_treatment
SELECT * FROM disease_cohort LEFT JOIN time_to_first_treatment USING (patient)
