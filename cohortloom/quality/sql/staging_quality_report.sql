-- The faults of each event table.
-- uses: merged_patients
WITH events AS (
    SELECT 'conditions' AS table_name, patient, encounter, exported_on, start_date AS dated,
           stop_date < start_date AS reversed,
           row_number() OVER (PARTITION BY start_date, stop_date, patient, encounter, code, description) AS copy_no
    FROM conditions
    UNION ALL
    SELECT 'medications', patient, encounter, exported_on, start_time::DATE, stop_time < start_time,
           row_number() OVER (PARTITION BY start_time, stop_time, patient, encounter, code, totalcost, payer_coverage)
    FROM medications
    UNION ALL
    SELECT 'patient_procedures', patient, encounter, exported_on, start_time::DATE, false,
           row_number() OVER (PARTITION BY start_time, patient, encounter, code, base_cost)
    FROM patient_procedures
    UNION ALL
    SELECT 'observations', patient, encounter, exported_on, obs_time::DATE, false,
           row_number() OVER (PARTITION BY obs_time, patient, encounter, code, obs_value, units, obs_type)
    FROM observations
), visits AS (
    SELECT id AS encounter, list(patient) AS attendees FROM encounters GROUP BY id
)
SELECT table_name, count(copy_no) AS n_rows,
       count(copy_no) FILTER (WHERE known.patient IS NULL) AS n_unknown_patient,
       count(copy_no) FILTER (WHERE attendees IS NULL) AS n_unlinked,
       count(copy_no) FILTER (WHERE NOT list_contains(attendees, events.patient)) AS n_other_patient,
       count(copy_no) FILTER (WHERE dated IS NULL) AS n_undated,
       count(copy_no) FILTER (WHERE reversed) AS n_reversed,
       count(copy_no) FILTER (WHERE dated < birthdate OR dated > deathdate) AS n_outside_life,
       count(copy_no) FILTER (WHERE exported_on - dated > 31) AS n_late,
       count(copy_no) FILTER (WHERE copy_no > 1) AS n_repeats
FROM (SELECT unnest(['conditions', 'medications', 'patient_procedures', 'observations']) AS table_name)
LEFT JOIN events USING (table_name)
LEFT JOIN visits USING (encounter)
LEFT JOIN merged_patients known ON known.patient = events.patient
GROUP BY table_name
