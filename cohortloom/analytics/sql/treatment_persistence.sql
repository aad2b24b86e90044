-- Per ingredient, the Kaplan-Meier share of members whose first course of supplies is unbroken.
-- uses: member_supplies, merged_patients
WITH supplies AS (
    SELECT *, max(last_day) OVER course AS covered_to, lead(first_day) OVER course AS next_day,
           bool_and(has_stop) OVER (PARTITION BY patient, ingredient, first_day) AS all_stop
    FROM member_supplies WHERE first_day IS NOT NULL
    WINDOW course AS (PARTITION BY patient, ingredient ORDER BY first_day)
), courses AS (
    SELECT ingredient, drug_class, min(first_day) AS began, least(deathdate, DATE '2025-01-01') AS record_end,
           min(covered_to) FILTER (WHERE next_day IS NULL OR next_day - covered_to > 90) AS ended,
           arg_min(all_stop, first_day) FILTER (WHERE next_day IS NULL OR next_day - covered_to > 90) AS is_closed
    FROM supplies JOIN merged_patients USING (patient)
    GROUP BY patient, ingredient, drug_class, deathdate
), days AS (
    SELECT ingredient, drug_class, (least(ended, record_end) - began)::INT AS days_on_drug,
           count(*) FILTER (WHERE record_end - ended > 90 AND is_closed) AS n_stopped,
           count(*) FILTER (WHERE record_end - ended <= 90 OR NOT is_closed) AS n_censored
    FROM courses WHERE began <= record_end GROUP BY ALL
), risks AS (
    SELECT ingredient, drug_class, days_on_drug,
           sum(n_stopped + n_censored) OVER (PARTITION BY ingredient ORDER BY days_on_drug DESC)::BIGINT AS n_at_risk,
           n_stopped, n_censored
    FROM days
)
SELECT *, product(1 - n_stopped / n_at_risk) OVER (PARTITION BY ingredient ORDER BY days_on_drug) AS persistent_share
FROM risks
