-- The summary of the model made from the export batches and the next vocabulary release alone.
-- uses: exported_model_inputs, mapping_targets, core_table_names
WITH targets AS (
    FROM mapping_targets WHERE edition = 'next'
), mapped AS (
    SELECT table_name, patient, dated, vocabulary_id IS NOT NULL AND coalesce(concept_id, 0) = 0 AS unmapped,
           encounter IN (SELECT encounter FROM exported_model_inputs WHERE table_name = 'visit_occurrence') AS linked
    FROM exported_model_inputs
    LEFT JOIN targets USING (vocabulary_id, code)
    LEFT JOIN (SELECT code AS units FROM targets WHERE vocabulary_id = 'UCUM') USING (units)
    WHERE patient IN (SELECT patient FROM exported_model_inputs WHERE table_name = 'person')
)
SELECT table_name, count(patient) AS n_rows, count(DISTINCT patient) AS n_persons,
       count(*) FILTER (WHERE unmapped) AS n_unmapped, count(*) FILTER (WHERE linked) AS n_with_visit,
       min(dated) AS first_date, max(dated) AS last_date
FROM core_table_names LEFT JOIN mapped USING (table_name)
GROUP BY table_name
