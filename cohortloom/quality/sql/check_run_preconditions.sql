-- The table counts and guards of the default study.
-- uses: qualifying_patients, standard_codes, disease_cohort
SELECT *, if(observed >= required, 'ok', 'error') AS status
FROM (
    SELECT 'quota', count(*), (SELECT count(DISTINCT id) // 5 FROM patients) FROM qualifying_patients
    UNION ALL SELECT 'cohort', count(*), 1 FROM disease_cohort
    UNION ALL SELECT 'disease_concept', count(*), 1 FROM standard_codes
    WHERE vocabulary_id = 'SNOMED' AND code = '69896004'
    UNION ALL SELECT 'patients', count(*), 1 FROM patients
    UNION ALL SELECT 'concept', count(*), 1 FROM concept
    UNION ALL SELECT 'encounters', count(*), 0 FROM encounters
    UNION ALL SELECT 'conditions', count(*), 0 FROM conditions
    UNION ALL SELECT 'medications', count(*), 0 FROM medications
    UNION ALL SELECT 'patient_procedures', count(*), 0 FROM patient_procedures
    UNION ALL SELECT 'observations', count(*), 0 FROM observations
    UNION ALL SELECT 'concept_relationship', count(*), 0 FROM concept_relationship
    UNION ALL SELECT 'concept_ancestor', count(*), 0 FROM concept_ancestor
    UNION ALL SELECT 'drug_strength', count(*), 0 FROM drug_strength
) AS checks(check_name, observed, required)
