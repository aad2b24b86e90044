-- The person table.
-- uses: merged_patients, person_keys, standard_codes
SELECT person_id, patient,
       (SELECT coalesce(min(concept_id), 0) FROM standard_codes
        WHERE vocabulary_id = 'Gender' AND code = gender) AS gender_concept_id,
       year(birthdate)::INT AS year_of_birth, month(birthdate)::INT AS month_of_birth,
       day(birthdate)::INT AS day_of_birth, birthdate::TIMESTAMP AS birth_datetime,
       (SELECT coalesce(min(concept_id), 0) FROM standard_codes
        WHERE vocabulary_id = 'Race' AND code = race) AS race_concept_id,
       (SELECT coalesce(min(concept_id), 0) FROM standard_codes
        WHERE vocabulary_id = 'Ethnicity' AND code = ethnicity) AS ethnicity_concept_id,
       gender AS gender_source_value, race AS race_source_value, ethnicity AS ethnicity_source_value
FROM merged_patients JOIN person_keys USING (patient)
