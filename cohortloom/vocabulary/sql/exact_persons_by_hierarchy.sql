-- The exact number of patients with a record under each concept.
-- uses: known_patient_events, standard_codes
SELECT ancestor_concept_id AS concept_id, count(DISTINCT descendant_concept_id) AS n_used_concepts,
       count(DISTINCT patient) AS n_persons
FROM known_patient_events
JOIN standard_codes used USING (vocabulary_id, code)
JOIN concept_ancestor ON descendant_concept_id = used.concept_id
GROUP BY ancestor_concept_id
