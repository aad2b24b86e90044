-- Each retired concept with its nearest current successor, from all loop-free chains of replacements.
WITH RECURSIVE chains(concept_id, reached, path) AS (
    SELECT concept_id, concept_id, [concept_id] FROM concept WHERE invalid_reason IS NOT NULL
    UNION ALL
    SELECT concept_id, concept_id_2, list_append(path, concept_id_2)
    FROM chains JOIN concept_relationship ON concept_id_1 = reached
    WHERE relationship_id = 'Concept replaced by' AND invalid_reason IS NULL
      AND NOT list_contains(path, concept_id_2)
), nearest AS (
    SELECT concept_id, reached AS current_concept_id, (len(path) - 1)::INT AS n_steps
    FROM chains
    WHERE reached IN (SELECT concept_id FROM concept WHERE standard_concept = 'S' AND invalid_reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY concept_id ORDER BY len(path), reached) = 1
)
SELECT concept_id, vocabulary_id, concept_code, current_concept_id, n_steps
FROM concept LEFT JOIN nearest USING (concept_id)
WHERE invalid_reason IS NOT NULL
