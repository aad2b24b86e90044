-- Each member's charges in the year before and the year from the index date.
-- uses: disease_cohort, cdm_cost
WITH events AS (
    SELECT *, event_date - index_date BETWEEN -365 AND -1 AS is_before,
           event_date - index_date BETWEEN 0 AND 364 AS is_after
    FROM (SELECT *, unnest(['Visit', 'Drug', 'Procedure']) AS cost_domain_id FROM disease_cohort)
    LEFT JOIN cdm_cost USING (patient, cost_domain_id)
    WHERE index_date IS NOT NULL
)
SELECT patient, cost_domain_id, count(*) FILTER (WHERE is_before) AS n_before,
       count(*) FILTER (WHERE is_after) AS n_after,
       coalesce(sum(total_charge) FILTER (WHERE is_before), 0)::DECIMAL(28, 2) AS charge_before,
       coalesce(sum(total_charge) FILTER (WHERE is_after), 0)::DECIMAL(28, 2) AS charge_after
FROM events
GROUP BY ALL
