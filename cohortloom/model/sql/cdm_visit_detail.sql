-- The visit detail table, without its row numbers.
-- uses: encounters_with_lead, person_keys, visit_keys
SELECT person_id, visit_occurrence_id, detail.encounter, patient, lead_encounter,
       first_day AS visit_detail_start_date, last_day AS visit_detail_end_date,
       32817::BIGINT AS visit_detail_type_concept_id
FROM encounters_with_lead detail
JOIN person_keys USING (patient) JOIN visit_keys ON visit_keys.encounter = lead_encounter
