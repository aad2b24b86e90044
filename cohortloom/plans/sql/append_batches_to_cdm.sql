-- Each core table before and after the export batches are added to the model of the staged records.
-- uses: exported_model_inputs, mapping_targets, core_table_names, core_rows
WITH all_patients AS (
    SELECT id FROM patients UNION SELECT patient FROM exported_model_inputs WHERE table_name = 'person'
), all_encounters AS (
    SELECT id FROM encounters UNION SELECT encounter FROM exported_model_inputs WHERE table_name = 'visit_occurrence'
), targets AS (
    FROM mapping_targets WHERE edition = 'loaded'
), model AS (
    SELECT table_name, patient, has_visit, false AS is_added FROM core_rows
    UNION ALL
    SELECT table_name, patient, encounter IN (FROM all_encounters), true
    FROM exported_model_inputs
    LEFT JOIN targets USING (vocabulary_id, code)
    LEFT JOIN (SELECT code AS units FROM targets WHERE vocabulary_id = 'UCUM') USING (units)
    WHERE patient IN (FROM all_patients)
      AND NOT (table_name IN ('person', 'observation_period', 'death') AND patient IN (SELECT id FROM patients))
      AND NOT (table_name = 'visit_occurrence' AND encounter IN (SELECT id FROM encounters))
)
SELECT table_name, count(*) FILTER (WHERE NOT is_added) AS n_before, count(*) FILTER (WHERE is_added) AS n_added,
       count(is_added) AS n_after, count(DISTINCT patient) AS n_persons,
       count(*) FILTER (WHERE has_visit) AS n_with_visit
FROM core_table_names LEFT JOIN model USING (table_name)
GROUP BY table_name
