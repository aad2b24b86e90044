-- The rows per table and patient after half of the eligible patients are drawn from the distinct export files.
-- uses: accepted_export_lines
WITH files AS (
    SELECT min(batch_id) AS batch_id, file_name
    FROM (SELECT batch_id, file_name, list(row(line_no, line_text) ORDER BY line_no) AS lines
          FROM export_lines GROUP BY ALL)
    GROUP BY file_name, lines
), staged AS (
    SELECT regexp_replace(file_name, '\.csv$', '') AS table_name, cell,
           if(file_name = 'patients.csv', cell['Id'], coalesce(cell['PATIENT'], cell['PATIENTID'])) AS patient,
           file_name = 'patients.csv' OR file_name IN (
               SELECT file_name FROM export_records WHERE line_no = 1 AND list_has_any(fields, ['PATIENT', 'PATIENTID'])
           ) AS is_personal
    FROM accepted_export_lines JOIN files USING (batch_id, file_name)
), pool AS (
    SELECT patient FROM staged
    WHERE table_name = 'patients' AND cell['STATE'] = 'Massachusetts' AND cell['MARITAL'] IS NOT NULL
      AND cell['BIRTHDATE'] > '1904-01-01' AND cell['BIRTHDATE'] <= '1980-01-01' AND patient IS NOT NULL
    INTERSECT
    SELECT patient FROM staged WHERE table_name = 'conditions' AND cell['CODE'] = '69896004'
), drawn AS (
    SELECT patient FROM pool
    QUALIFY 2 * row_number() OVER (ORDER BY md5('20240101:' || patient)) <= count(*) OVER () + 1
)
SELECT table_name, patient, count(*) AS n_rows
FROM staged WHERE NOT is_personal OR patient IN (FROM drawn)
GROUP BY ALL
