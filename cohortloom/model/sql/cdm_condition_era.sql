-- The condition era table.
-- uses: all_eras
SELECT patient, concept_id AS condition_concept_id, era_start AS condition_era_start_date,
       era_end AS condition_era_end_date, n_rows AS condition_occurrence_count
FROM all_eras
WHERE kind = 'condition'
