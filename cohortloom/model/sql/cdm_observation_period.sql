-- The observation period table.
-- uses: merged_patients, person_keys
SELECT person_id AS observation_period_id, person_id, patient, birthdate AS observation_period_start_date,
       coalesce(deathdate, DATE '2025-01-01') AS observation_period_end_date,
       32817::BIGINT AS period_type_concept_id
FROM merged_patients JOIN person_keys USING (patient)
