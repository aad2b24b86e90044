-- The pairs and triples of other diagnoses that enough members share, by trying the frequent codes together.
-- uses: disease_cohort, snomed_codes_under, standard_codes
WITH threshold AS (
    SELECT greatest(2, ceil(count(*) / 200)) FROM disease_cohort
), diagnosed AS (
    SELECT DISTINCT patient, code FROM conditions SEMI JOIN disease_cohort USING (patient)
    WHERE code IN (SELECT code FROM standard_codes WHERE vocabulary_id = 'SNOMED'
                   EXCEPT SELECT code FROM snomed_codes_under WHERE root_code = '69896004')
), held AS (
    FROM diagnosed QUALIFY count(*) OVER (PARTITION BY code) >= (FROM threshold)
), pairs AS (
    SELECT patient, a.code || '+' || b.code AS codes, b.code AS last_code
    FROM held a JOIN held b USING (patient) WHERE a.code < b.code
), together AS (
    SELECT codes, 2 AS n_codes FROM pairs
    UNION ALL SELECT codes || '+' || code, 3 FROM pairs JOIN held USING (patient) WHERE last_code < code
)
SELECT codes, n_codes, count(*) AS n_persons, count(*) / (SELECT count(*) FROM disease_cohort) AS support
FROM together
GROUP BY codes, n_codes
HAVING count(*) >= (FROM threshold)
