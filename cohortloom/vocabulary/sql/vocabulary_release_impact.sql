-- The recorded codes whose concept differs in the next release.
-- uses: code_usage, standard_codes, load_concepts
SELECT source_table, code, old_concept_id, new_concept_id,
       CASE WHEN old_concept_id = 0 THEN 'gained' WHEN new_concept_id = 0 THEN 'lost' ELSE 'moved' END AS change_kind,
       n_rows, n_patients
FROM (
    SELECT *,
           (SELECT coalesce(min(concept_id), 0) FROM standard_codes c
            WHERE c.vocabulary_id = used.vocabulary_id AND c.code = used.code) AS old_concept_id,
           (SELECT coalesce(min(concept_id), 0) FROM load_concepts c
            WHERE c.vocabulary_id = used.vocabulary_id AND concept_code = used.code
              AND standard_concept = 'S') AS new_concept_id
    FROM code_usage used
)
WHERE old_concept_id <> new_concept_id
