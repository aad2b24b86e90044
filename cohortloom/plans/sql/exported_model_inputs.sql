-- The export batches as inputs of the core tables: one row per distinct patient or encounter, and per event.
-- uses: accepted_export_lines
WITH people AS (
    SELECT cell['Id'] AS patient, min(cell['BIRTHDATE']) AS born, min(cell['DEATHDATE']) AS died,
           min(cell['GENDER']) AS gender
    FROM accepted_export_lines WHERE file_name = 'patients.csv' AND cell['Id'] IS NOT NULL GROUP BY ALL
), routes(file_name, table_name, vocabulary_id) AS (
    VALUES ('conditions.csv', 'condition_occurrence', 'SNOMED'), ('medications.csv', 'drug_exposure', 'RxNorm'),
           ('procedures.csv', 'procedure_occurrence', 'SNOMED'), ('observations.csv', 'measurement', 'LOINC')
)
SELECT * REPLACE (dated[:10]::DATE AS dated)
FROM (
    SELECT 'person', patient, NULL, 'Gender', gender, NULL, born FROM people
    UNION ALL SELECT 'observation_period', patient, NULL, NULL, NULL, NULL, born FROM people
    UNION ALL SELECT 'death', patient, NULL, NULL, NULL, NULL, died FROM people WHERE died IS NOT NULL
    UNION ALL
    SELECT 'visit_occurrence', min(cell['PATIENT']), cell['Id'], 'Visit', min(cell['CODE']), NULL, min(cell['START'])
    FROM accepted_export_lines WHERE file_name = 'encounters.csv' AND cell['Id'] IS NOT NULL GROUP BY cell['Id']
    UNION ALL
    SELECT if(table_name = 'measurement' AND cell['TYPE'] IN ('text', 'string', 'social-history'),
              'observation', table_name),
           cell['PATIENT'], cell['ENCOUNTER'], vocabulary_id, cell['CODE'], cell['UNITS'],
           if(table_name = 'measurement', cell['DATE'], cell['START'])
    FROM accepted_export_lines JOIN routes USING (file_name)
) AS inputs(table_name, patient, encounter, vocabulary_id, code, units, dated)
