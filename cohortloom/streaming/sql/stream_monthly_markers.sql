-- The distinct marker results per code and month.
-- uses: measured_observations
SELECT code, date_trunc('month', obs_time)::DATE AS month_start, count(*) AS n_results,
       count(value_as_number) AS n_values, avg(value_as_number) AS mean_value, max(value_as_number) AS max_value
FROM (SELECT DISTINCT patient, obs_time, code, obs_value, value_as_number FROM measured_observations)
WHERE code IN ('1988-5', '4537-7') AND obs_time IS NOT NULL
GROUP BY ALL
