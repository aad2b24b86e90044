-- The drawn patients' staged and exported records, and all records that are about no patient, as a reload finds them.
-- uses: export_verdicts
WITH staged(table_name, patient, code, event_time, text_value, amount, fields) AS (
    SELECT 'patients', id, NULL, birthdate::TIMESTAMP, address, NULL::DECIMAL(18, 2),
           [id, birthdate::VARCHAR, deathdate::VARCHAR, marital, race, ethnicity, gender, address, city, state_name, zip]
    FROM patients
    UNION ALL SELECT 'encounters', patient, code, start_time, NULL, total_claim_cost,
           [id, start_time::VARCHAR, stop_time::VARCHAR, patient, organization, provider, payer, encounterclass, code,
            total_claim_cost::VARCHAR, payer_coverage::VARCHAR]
    FROM encounters
    UNION ALL SELECT 'conditions', patient, code, start_date, description, NULL,
           [start_date::VARCHAR, stop_date::VARCHAR, patient, encounter, code, description]
    FROM conditions
    UNION ALL SELECT 'medications', patient, code, start_time, NULL, totalcost,
           [start_time::VARCHAR, stop_time::VARCHAR, patient, encounter, code, totalcost::VARCHAR,
            payer_coverage::VARCHAR]
    FROM medications
    UNION ALL SELECT 'procedures', patient, code, start_time, NULL, base_cost,
           [start_time::VARCHAR, patient, encounter, code, base_cost::VARCHAR]
    FROM patient_procedures
    UNION ALL SELECT 'observations', patient, code, obs_time, obs_value, NULL,
           [obs_time::VARCHAR, patient, encounter, code, obs_value, units, obs_type]
    FROM observations
), merged AS (
    SELECT * EXCLUDE (fields), len(list_filter(fields, lambda field: field <> '')) AS n_values FROM staged
    UNION ALL
    SELECT regexp_replace(file_name, '\.csv$', ''),
           if(file_name = 'patients.csv', cell['Id'], coalesce(cell['PATIENT'], cell['PATIENTID'])), cell['CODE'],
           coalesce(cell['BIRTHDATE'], cell['START'], cell['DATE'])::TIMESTAMP,
           coalesce(cell['ADDRESS'], cell['DESCRIPTION'], cell['VALUE'], cell['NAME'], cell['NOTES']),
           coalesce(cell['TOTAL_CLAIM_COST'], cell['TOTALCOST'], cell['BASE_COST'], cell['AMOUNT'])::DECIMAL(18, 2),
           n_values
    FROM export_verdicts WHERE reason IS NULL
), drawn AS (
    SELECT patient FROM merged WHERE table_name = 'conditions' AND code = '69896004' AND patient IS NOT NULL
    GROUP BY patient
    QUALIFY row_number() OVER (ORDER BY md5('20240101:' || patient))
            <= (SELECT count(DISTINCT patient) // 5 FROM merged WHERE table_name = 'patients')
)
SELECT table_name, nullif(patient, '') AS patient, nullif(code, '') AS code,
       date_trunc('second', event_time) AS event_time, nullif(text_value, '') AS text_value, amount,
       n_values::INT AS n_values
FROM merged
WHERE table_name IN ('organizations', 'payers', 'providers') OR merged.patient IN (FROM drawn)
