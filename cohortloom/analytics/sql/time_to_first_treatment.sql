-- Each treated member's first exposure of all.
-- uses: treatment_exposures
SELECT patient, first_exposure_date AS first_treatment_date, ingredient AS first_agent,
       drug_class AS first_agent_class, days_from_index
FROM treatment_exposures
QUALIFY row_number() OVER (PARTITION BY patient ORDER BY first_exposure_date NULLS LAST, ingredient) = 1
