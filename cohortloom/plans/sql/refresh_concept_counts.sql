-- The records and persons of each concept in the exports before 2021, and in all of them.
-- uses: standard_codes
WITH events(table_name, vocabulary_id, patient, code, exported_on) AS (
    SELECT 'condition_occurrence', 'SNOMED', patient, code, exported_on FROM conditions
    UNION ALL SELECT 'procedure_occurrence', 'SNOMED', patient, code, exported_on FROM patient_procedures
    UNION ALL SELECT 'drug_exposure', 'RxNorm', patient, code, exported_on FROM medications
    UNION ALL SELECT if(obs_type IN ('text', 'string', 'social-history'), 'observation', 'measurement'), 'LOINC',
                     patient, code, exported_on FROM observations
)
SELECT table_name, coalesce(concept_id, 0) AS concept_id,
       count(*) FILTER (WHERE exported_on < DATE '2021-01-01') AS n_records_before,
       count(DISTINCT patient) FILTER (WHERE exported_on < DATE '2021-01-01') AS n_persons_before,
       count(*) AS n_records, count(DISTINCT patient) AS n_persons
FROM events LEFT JOIN standard_codes USING (vocabulary_id, code)
WHERE patient IN (SELECT id FROM patients)
GROUP BY ALL
