-- The concept table of the next release.
-- uses: release_records
SELECT file_name, line_no, cell['concept_id']::BIGINT AS concept_id, cell['concept_name'] AS concept_name,
       cell['domain_id'] AS domain_id, cell['vocabulary_id'] AS vocabulary_id,
       cell['concept_class_id'] AS concept_class_id, cell['standard_concept'] AS standard_concept,
       cell['concept_code'] AS concept_code,
       strptime(cell['valid_start_date'], '%Y%m%d')::DATE AS valid_start_date,
       strptime(cell['valid_end_date'], '%Y%m%d')::DATE AS valid_end_date,
       cell['invalid_reason'] AS invalid_reason
FROM release_records
WHERE file_name IN ('CONCEPT.csv', 'CONCEPT_CPT4.csv') AND NOT is_rejected AND NOT is_nameless
