-- Whether each member who was diagnosed before 2023, and had no biologic yet, starts one within two years.
-- uses: disease_cohort, treatment_exposures
SELECT patient, index_date, if(min(days_from_index) <= 730, 1, 0) AS label
FROM disease_cohort LEFT JOIN (FROM treatment_exposures WHERE drug_class = 'biologic') USING (patient)
WHERE index_date < DATE '2023-01-01'
GROUP BY patient, index_date
HAVING coalesce(min(days_from_index) > 0, true)
