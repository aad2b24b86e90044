-- Condition, drug and dose eras. A span opens an era unless an earlier one ends within 30 days before it.
-- uses: standard_codes, code_ancestors, conform_drug_strength
WITH drug_subjects AS (
    SELECT code, 'drug' AS kind, concept_id, NULL::DECIMAL(38, 10) AS dose, NULL::BIGINT AS unit
    FROM code_ancestors JOIN concept USING (vocabulary_id)
    WHERE concept_id = ancestor_concept_id AND vocabulary_id = 'RxNorm' AND standard_concept = 'S'
      AND concept_class_id = 'Ingredient'
    UNION
    SELECT code, 'dose', ingredient_concept_id, amount_value, amount_unit_concept_id
    FROM standard_codes JOIN conform_drug_strength ON drug_concept_id = concept_id
    WHERE vocabulary_id = 'RxNorm' AND invalid_reason IS NULL
      AND amount_value IS NOT NULL AND amount_unit_concept_id IS NOT NULL
), spans AS (
    SELECT patient, kind, concept_id, dose, unit, start_time::DATE AS first_day,
           greatest(start_time, stop_time)::DATE AS last_day
    FROM medications JOIN drug_subjects USING (code)
    UNION ALL
    SELECT patient, 'condition', concept_id, NULL, NULL, start_date, greatest(start_date, stop_date)
    FROM conditions JOIN standard_codes USING (code) WHERE vocabulary_id = 'SNOMED'
), marked AS (
    SELECT *, first_day - max(last_day) OVER (
               PARTITION BY patient, kind, concept_id, dose, unit ORDER BY first_day
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) <= 30 AS continues
    FROM spans WHERE first_day IS NOT NULL AND patient IN (SELECT id FROM patients)
), assigned AS (
    SELECT *, max(if(continues, NULL, first_day)) OVER (
               PARTITION BY patient, kind, concept_id, dose, unit ORDER BY first_day) AS era_start
    FROM marked
)
SELECT patient, kind, concept_id, dose, unit, era_start, max(last_day) AS era_end, count(*) AS n_rows
FROM assigned
GROUP BY ALL
