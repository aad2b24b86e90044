-- The device exposure table, without its row numbers.
-- uses: accepted_export_lines, person_keys, visit_keys, standard_codes
WITH devices AS (
    SELECT cell['PATIENT'] AS patient, cell['ENCOUNTER'] AS encounter, cell['CODE'] AS code,
           cell['START'][:10]::DATE AS start_date, cell['STOP'][:10]::DATE AS stop_date
    FROM accepted_export_lines WHERE file_name = 'devices.csv'
)
SELECT person_id, visit_occurrence_id, patient, encounter, coalesce(concept_id, 0) AS device_concept_id,
       start_date AS device_exposure_start_date, stop_date AS device_exposure_end_date,
       32817::BIGINT AS device_type_concept_id, code AS device_source_value,
       device_concept_id AS device_source_concept_id
FROM devices JOIN person_keys USING (patient) LEFT JOIN visit_keys USING (encounter)
LEFT JOIN (FROM standard_codes WHERE vocabulary_id = 'SNOMED') USING (code)
