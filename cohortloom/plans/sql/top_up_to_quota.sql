-- The decision for each of three quotas.
-- uses: qualifying_patients, accepted_export_lines
WITH together AS (
    FROM qualifying_patients
    UNION SELECT cell['PATIENT'] FROM accepted_export_lines
    WHERE file_name = 'conditions.csv' AND cell['CODE'] = '69896004'
), counts AS (
    SELECT unnest([20, 48, 80]) AS quota_pct, (SELECT count(DISTINCT id) FROM patients) AS n_patients,
           (SELECT count(*) FROM qualifying_patients) AS n_first, (SELECT count(patient) FROM together) AS n_together
)
SELECT quota_pct, n_patients * quota_pct // 100 AS quota, n_first, n_first < quota AS topped_up,
       if(topped_up, n_together, n_first) AS n_final, if(n_final >= quota, 'met', 'short') AS status
FROM counts
