-- The death table.
-- uses: merged_patients, person_keys
SELECT person_id, patient, deathdate AS death_date, 32817::BIGINT AS death_type_concept_id
FROM merged_patients JOIN person_keys USING (patient)
WHERE deathdate IS NOT NULL
