-- Each staging table's rows and patients before and after the export batches are appended.
-- uses: accepted_export_lines, load_staging_files
WITH merged(table_name, patient, is_added) AS (
    SELECT regexp_replace(file_name, '\.csv$', ''),
           if(file_name = 'patients.csv', cell['Id'], coalesce(cell['PATIENT'], cell['PATIENTID'])), true
    FROM accepted_export_lines
    UNION ALL SELECT 'patients', id, false FROM patients
    UNION ALL SELECT 'encounters', patient, false FROM encounters
    UNION ALL SELECT 'conditions', patient, false FROM conditions
    UNION ALL SELECT 'medications', patient, false FROM medications
    UNION ALL SELECT 'procedures', patient, false FROM patient_procedures
    UNION ALL SELECT 'observations', patient, false FROM observations
), names(table_name) AS (
    SELECT unnest(['patients', 'encounters', 'conditions', 'medications', 'procedures', 'observations'])
    UNION SELECT regexp_replace(file_name, '\.csv$', '') FROM load_staging_files
)
SELECT table_name, count(*) FILTER (WHERE NOT is_added) AS n_before, count(*) FILTER (WHERE is_added) AS n_added,
       count(is_added) AS n_after, count(DISTINCT patient) AS n_patients
FROM names LEFT JOIN merged USING (table_name)
GROUP BY table_name
