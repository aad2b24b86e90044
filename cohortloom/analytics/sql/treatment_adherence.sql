-- The covered days in each first year of treatment, counted day by day.
-- uses: treatment_exposures, member_supplies
WITH days AS (
    SELECT patient, ingredient_concept_id, ingredient, first_exposure_date,
           unnest(generate_series(first_day - first_exposure_date, least(last_day - first_exposure_date, 364))) AS n
    FROM treatment_exposures JOIN member_supplies USING (patient, ingredient_concept_id, ingredient)
    WHERE first_day IS NOT NULL
)
SELECT patient, ingredient_concept_id, ingredient, first_exposure_date, count(DISTINCT n)::INT AS days_covered,
       count(DISTINCT n) / 365 AS proportion_covered
FROM days
GROUP BY ALL
