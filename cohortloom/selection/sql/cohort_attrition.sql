-- The patients left after each selection step.
-- uses: merged_patients, qualifying_patients
WITH in_state AS (
    FROM merged_patients WHERE state_name = 'Massachusetts'
), of_age AS (
    FROM in_state WHERE birthdate > DATE '1904-01-01' AND birthdate <= DATE '1980-01-01'
), diagnosed AS (
    SELECT patient, least(deathdate, DATE '2025-01-01') AS record_end
    FROM of_age SEMI JOIN qualifying_patients USING (patient)
), steps(step_no, step_name, n_remaining) AS (
    SELECT 1, 'all', count(*) FROM merged_patients
    UNION ALL SELECT 2, 'state', count(*) FROM in_state
    UNION ALL SELECT 3, 'age', count(*) FROM of_age
    UNION ALL SELECT 4, 'ever_diagnosed', count(*) FROM diagnosed
    UNION ALL SELECT 5, 'still_active', count(DISTINCT patient) FROM diagnosed JOIN conditions USING (patient)
    WHERE code = '69896004' AND start_date <= record_end AND (stop_date IS NULL OR stop_date > record_end)
)
SELECT *, coalesce(lag(n_remaining) OVER (ORDER BY step_no) - n_remaining, 0) AS n_removed FROM steps
