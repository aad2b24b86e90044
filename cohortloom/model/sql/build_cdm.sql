-- The summary of the core model.
-- uses: core_table_names, core_rows
SELECT table_name, count(patient) AS n_rows, count(DISTINCT patient) AS n_persons,
       count(*) FILTER (WHERE concept_id = 0) AS n_unmapped, count(*) FILTER (WHERE has_visit) AS n_with_visit,
       min(dated) AS first_date, max(dated) AS last_date
FROM core_table_names LEFT JOIN core_rows USING (table_name)
GROUP BY table_name
