-- The default draw from the qualifying patients.
-- uses: qualifying_patients
SELECT patient FROM qualifying_patients
QUALIFY row_number() OVER (ORDER BY md5('20240101:' || patient)) <= (SELECT count(DISTINCT id) // 5 FROM patients)
