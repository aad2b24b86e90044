-- The distinct patients of each diagnosis code.
SELECT code, count(DISTINCT patient) AS n_patients, n_patients >= 1000 AS meets_quota
FROM conditions
WHERE code IS NOT NULL AND patient IS NOT NULL
GROUP BY code
