-- The comorbidities of the default study, with their concepts.
-- uses: standard_codes
SELECT comorbidity, snomed_code, min(concept_id) AS concept_id
FROM (
    VALUES ('Cardiovascular disease', '49601007'), ('Osteoporosis', '64859006'),
           ('Depressive disorder', '35489007'), ('Diabetes mellitus', '73211009')
) AS listed(comorbidity, snomed_code)
LEFT JOIN standard_codes ON code = snomed_code AND vocabulary_id = 'SNOMED'
GROUP BY ALL
