-- Runs of encounters with one payer.
-- uses: merged_encounters
WITH marked AS (
    SELECT *, payer IS DISTINCT FROM lag(payer) OVER (PARTITION BY patient ORDER BY start_time, encounter) AS opens
    FROM merged_encounters WHERE start_time IS NOT NULL AND payer IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY patient ORDER BY start_time, encounter)::BIGINT AS period_no
    FROM marked
)
SELECT patient, period_no, payer, min(start_time)::DATE AS payer_plan_period_start_date,
       max(greatest(start_time, stop_time))::DATE AS payer_plan_period_end_date, count(*) AS n_encounters
FROM numbered
GROUP BY ALL
