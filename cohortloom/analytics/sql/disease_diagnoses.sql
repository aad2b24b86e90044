-- The diagnoses that put a known patient into the cohort.
-- uses: snomed_codes_under
SELECT * FROM conditions
WHERE code IN (SELECT code FROM snomed_codes_under WHERE root_code = '69896004')
  AND patient IN (SELECT id FROM patients)
