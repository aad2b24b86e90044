-- The Kaplan-Meier share of members who are still untreated.
-- uses: disease_cohort, merged_patients, time_to_first_treatment
WITH members AS (
    SELECT index_date, first_treatment_date, least(deathdate, DATE '2025-01-01') AS last_day,
           coalesce(first_treatment_date <= last_day, false) AS treated
    FROM disease_cohort JOIN merged_patients USING (patient) LEFT JOIN time_to_first_treatment USING (patient)
), days AS (
    SELECT (if(treated, first_treatment_date, last_day) - index_date)::INT AS days_from_index,
           count(*) FILTER (WHERE treated) AS n_treated, count(*) FILTER (WHERE NOT treated) AS n_censored
    FROM members WHERE index_date <= last_day AND coalesce(index_date <= first_treatment_date, true) GROUP BY ALL
), risks AS (
    SELECT days_from_index, sum(n_treated + n_censored) OVER (ORDER BY days_from_index DESC)::BIGINT AS n_at_risk,
           n_treated, n_censored
    FROM days
)
SELECT *, product(1 - n_treated / n_at_risk) OVER (ORDER BY days_from_index) AS untreated_share FROM risks
