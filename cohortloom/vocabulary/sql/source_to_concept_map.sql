-- The standard map, plus the usable local mappings that it lacks.
-- uses: source_to_standard_vocab_map, checked_local_mappings
WITH standard AS (
    SELECT DISTINCT source_vocabulary_id, source_code, target_concept_id, target_domain_id
    FROM source_to_standard_vocab_map
), added AS (
    SELECT source_vocabulary_id, source_code, target_concept_id, target_domain_id
    FROM checked_local_mappings WHERE problem IS NULL
    EXCEPT FROM standard
)
SELECT *, 'vocabulary' AS origin FROM standard UNION ALL SELECT *, 'local' FROM added
