-- The location table, without its row numbers.
SELECT address, city, state_name, zip, count(DISTINCT id) AS n_patients
FROM patients
WHERE coalesce(address, city, state_name, zip) IS NOT NULL
GROUP BY ALL
