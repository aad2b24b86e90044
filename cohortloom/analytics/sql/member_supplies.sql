-- The members' medication rows, once for each study ingredient in them.
-- uses: disease_cohort, code_ancestors, study_ingredients
SELECT patient, index_date, ingredient_concept_id, ingredient, drug_class, start_time::DATE AS first_day,
       greatest(start_time, stop_time)::DATE AS last_day, stop_time IS NOT NULL AS has_stop
FROM medications
JOIN disease_cohort USING (patient)
JOIN code_ancestors USING (code)
JOIN study_ingredients ON ingredient_concept_id = ancestor_concept_id
WHERE vocabulary_id = 'RxNorm'
