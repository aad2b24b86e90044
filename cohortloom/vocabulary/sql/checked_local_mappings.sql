-- The sites' own mappings, each with its problem, if it has one.
-- uses: release_records
WITH listed AS (
    SELECT line_no, too_long, cell['source_vocabulary_id'] AS source_vocabulary_id,
           cell['source_code'] AS source_code, cell['invalid_reason'] IS NOT NULL AS withdrawn,
           TRY_CAST(regexp_extract(cell['target_concept_id'], '^[+-]?\d+$') AS BIGINT) AS target_concept_id
    FROM release_records WHERE file_name = 'SOURCE_TO_CONCEPT_MAP.csv'
)
SELECT line_no, source_vocabulary_id, source_code, target_concept_id, domain_id AS target_domain_id,
       CASE WHEN too_long THEN 'too_many_fields'
            WHEN source_code IS NULL OR source_vocabulary_id IS NULL THEN 'no_source'
            WHEN withdrawn THEN 'withdrawn'
            WHEN concept_id IS NULL THEN 'unknown_target'
            WHEN standard_concept IS DISTINCT FROM 'S' OR invalid_reason IS NOT NULL THEN 'target_not_current'
       END AS problem
FROM listed LEFT JOIN concept ON concept_id = target_concept_id
