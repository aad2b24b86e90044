-- The dose era table.
-- uses: all_eras
SELECT patient, concept_id AS ingredient_concept_id, dose AS dose_value, unit AS unit_concept_id,
       era_start AS dose_era_start_date, era_end AS dose_era_end_date, n_rows AS drug_exposure_count
FROM all_eras
WHERE kind = 'dose'
