-- All numeric values of each test code and unit, in order.
-- uses: measured_observations
SELECT code, units, list(value_as_number ORDER BY value_as_number) AS sorted_values
FROM measured_observations
WHERE code IS NOT NULL AND value_as_number IS NOT NULL
GROUP BY ALL
