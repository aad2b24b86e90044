-- The features and the label of the first-line propensity model.
-- uses: disease_progression, time_to_first_treatment, merged_patients
SELECT patient, (year(first_treatment_date) - year(birthdate)) / 10 AS age_decades,
       if(gender = 'F', 1, 0) AS female, avg(ln(value_as_number)) AS log_crp,
       if(first_agent_class = 'biologic', 1, 0) AS biologic_first
FROM time_to_first_treatment JOIN merged_patients USING (patient) JOIN disease_progression USING (patient)
WHERE marker = 'C-reactive protein' AND value_as_number > 0 AND birthdate IS NOT NULL
  AND first_treatment_date - measurement_date BETWEEN 0 AND 180
GROUP BY ALL
