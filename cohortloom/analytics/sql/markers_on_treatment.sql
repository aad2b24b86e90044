-- Marker levels by the drug classes whose eras cover the test.
-- uses: disease_progression, cdm_drug_era, study_ingredients
WITH covered AS (
    SELECT *, (SELECT CASE count(DISTINCT drug_class) WHEN 0 THEN 'none' WHEN 1 THEN min(drug_class) ELSE 'both' END
               FROM cdm_drug_era era JOIN study_ingredients USING (ingredient_concept_id)
               WHERE era.patient = reading.patient
                 AND measurement_date BETWEEN drug_era_start_date AND drug_era_end_date) AS regimen
    FROM disease_progression reading
    WHERE value_as_number IS NOT NULL AND measurement_date IS NOT NULL
)
SELECT marker, regimen, count(*) AS n_readings, count(DISTINCT patient) AS n_persons,
       avg(value_as_number) AS mean_value
FROM covered
GROUP BY ALL
