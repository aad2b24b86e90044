-- Each member's first exposure to each ingredient.
-- uses: member_supplies
SELECT patient, ingredient_concept_id, ingredient, drug_class, min(first_day) AS first_exposure_date,
       min(first_day - index_date)::INT AS days_from_index
FROM member_supplies
GROUP BY ALL
