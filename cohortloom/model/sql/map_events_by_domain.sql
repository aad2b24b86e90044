-- Every event of a known patient, once per target of its code, with the table of the target's domain.
-- uses: known_patient_events, source_to_concept_map
WITH targets AS (
    SELECT DISTINCT vocabulary_id, code, target_concept_id, target_domain_id
    FROM (SELECT DISTINCT vocabulary_id, code FROM known_patient_events)
    JOIN source_to_concept_map ON source_code = code AND (source_vocabulary_id = vocabulary_id OR origin = 'local')
    QUALIFY rank() OVER (PARTITION BY vocabulary_id, code ORDER BY source_vocabulary_id <> vocabulary_id) = 1
)
SELECT CASE target_domain_id
           WHEN 'Condition' THEN 'condition_occurrence' WHEN 'Drug' THEN 'drug_exposure'
           WHEN 'Procedure' THEN 'procedure_occurrence' WHEN 'Measurement' THEN 'measurement'
           WHEN 'Device' THEN 'device_exposure' ELSE if(target_concept_id IS NULL, table_name, 'observation')
       END AS table_name,
       source_table, patient, encounter, code, coalesce(target_concept_id, 0) AS concept_id, event_date
FROM known_patient_events LEFT JOIN targets USING (vocabulary_id, code)
