-- Both key maps.
-- uses: person_keys, visit_keys
SELECT 'person' AS map_name, patient AS source_id, person_id AS surrogate_id FROM person_keys
UNION ALL SELECT 'visit', encounter, visit_occurrence_id FROM visit_keys
