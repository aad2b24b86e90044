-- Drug strengths with typed amounts and dates.
SELECT drug_concept_id, ingredient_concept_id,
       CASE WHEN regexp_full_match(amount_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(amount_value AS DECIMAL(38, 10)) END AS amount_value,
       amount_unit_concept_id,
       strptime(valid_start_date::VARCHAR, '%Y%m%d')::DATE AS valid_start_date,
       strptime(valid_end_date::VARCHAR, '%Y%m%d')::DATE AS valid_end_date,
       invalid_reason
FROM drug_strength
