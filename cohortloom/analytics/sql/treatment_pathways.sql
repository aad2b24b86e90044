-- The orders in which members start the ingredients.
-- uses: treatment_exposures
WITH starts AS (
    SELECT patient, ingredient, min(first_exposure_date) AS started
    FROM treatment_exposures WHERE first_exposure_date IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT patient, started, string_agg(ingredient, '+' ORDER BY ingredient) AS step FROM starts GROUP BY ALL
), paths AS (
    SELECT string_agg(step, ' > ' ORDER BY started) AS pathway, count(*)::INT AS n_steps FROM steps GROUP BY patient
)
SELECT pathway, n_steps, count(*) AS n_persons, count(*) / (SELECT count(*) FROM paths) AS share
FROM paths
GROUP BY pathway, n_steps
