-- Each drawn patient's rows in each staging table.
-- uses: drawn_patients
SELECT patient,
       (SELECT count(*) FROM patients WHERE id = drawn.patient) AS n_patient_rows,
       (SELECT count(*) FROM encounters WHERE patient = drawn.patient) AS n_encounters,
       (SELECT count(*) FROM conditions WHERE patient = drawn.patient) AS n_conditions,
       (SELECT count(*) FROM medications WHERE patient = drawn.patient) AS n_medications,
       (SELECT count(*) FROM patient_procedures WHERE patient = drawn.patient) AS n_procedures,
       (SELECT count(*) FROM observations WHERE patient = drawn.patient) AS n_observations
FROM drawn_patients drawn
