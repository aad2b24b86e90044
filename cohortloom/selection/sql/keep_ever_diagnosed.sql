-- The patient rows of those who ever had the disease.
-- uses: qualifying_patients
SELECT id, birthdate, deathdate, gender, state_name FROM patients WHERE id IN (FROM qualifying_patients)
