-- For the loaded and the next vocabulary release, one row for each model row that a code gives.
-- uses: standard_codes, load_concepts, release_records
WITH standard AS (
    SELECT 'loaded' AS edition, * FROM standard_codes
    UNION ALL SELECT 'next', vocabulary_id, concept_code, concept_id FROM load_concepts WHERE standard_concept = 'S'
), edges AS (
    SELECT 'loaded' AS edition, concept_id_1 AS concept_id, concept_id_2 AS target
    FROM concept_relationship WHERE relationship_id = 'Maps to'
    UNION ALL SELECT 'next', cell['concept_id_1']::BIGINT, cell['concept_id_2']::BIGINT
    FROM release_records
    WHERE file_name = 'CONCEPT_RELATIONSHIP.csv' AND NOT is_rejected AND cell['relationship_id'] = 'Maps to'
)
SELECT * FROM standard WHERE vocabulary_id NOT IN ('Gender', 'Visit')
UNION ALL
SELECT edition, vocabulary_id, code, min(concept_id) FROM standard WHERE vocabulary_id = 'Gender' GROUP BY ALL
UNION ALL
SELECT edition, vocabulary_id, code,
       (SELECT min(concept_id) FROM standard
        WHERE standard.edition = visit.edition AND standard.concept_id = coalesce(target, visit.concept_id))
FROM standard visit LEFT JOIN edges USING (edition, concept_id)
WHERE vocabulary_id = 'Visit'
