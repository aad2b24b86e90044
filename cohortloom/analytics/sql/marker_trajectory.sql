-- The markers' mean and quartiles per 90 days from diagnosis.
-- uses: disease_progression
SELECT marker, floor(days_from_index / 90)::INT AS period_no, count(*) AS n_readings,
       count(DISTINCT patient) AS n_persons, avg(value_as_number) AS mean_value,
       quantile_cont(value_as_number, 0.25) AS q1_value, quantile_cont(value_as_number, 0.5) AS median_value,
       quantile_cont(value_as_number, 0.75) AS q3_value
FROM disease_progression
WHERE value_as_number IS NOT NULL AND days_from_index IS NOT NULL
GROUP BY ALL
