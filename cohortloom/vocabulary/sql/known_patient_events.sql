-- The rows of the four event tables whose patient is known.
SELECT * FROM (
    SELECT 'conditions' AS source_table, 'condition' AS event_kind, 'condition_occurrence' AS table_name,
           'SNOMED' AS vocabulary_id, patient, encounter, code, start_date AS event_date
    FROM conditions
    UNION ALL
    SELECT 'medications', 'drug', 'drug_exposure', 'RxNorm', patient, encounter, code, start_time::DATE FROM medications
    UNION ALL
    SELECT 'patient_procedures', 'procedure', 'procedure_occurrence',
           'SNOMED', patient, encounter, code, start_time::DATE
    FROM patient_procedures
    UNION ALL
    SELECT 'observations', 'observation',
           if(obs_type IN ('text', 'string', 'social-history'), 'observation', 'measurement'),
           'LOINC', patient, encounter, code, obs_time::DATE
    FROM observations
)
WHERE patient IN (SELECT id FROM patients)
