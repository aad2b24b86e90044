-- The shortest 'Is a' paths among ICD10CM concepts, by breadth-first search.
WITH RECURSIVE nodes AS (
    SELECT concept_id FROM concept WHERE vocabulary_id = 'ICD10CM'
), edges AS (
    SELECT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
    WHERE relationship_id = 'Is a' AND invalid_reason IS NULL AND concept_id_2 IN (FROM nodes)
), levels(origin, frontier, seen, depth) AS (
    SELECT concept_id, [concept_id], [concept_id], 0 FROM nodes
    UNION ALL
    SELECT origin, list(DISTINCT parent), seen || list(DISTINCT parent), depth + 1
    FROM (SELECT *, unnest(frontier) AS child FROM levels) JOIN edges USING (child)
    WHERE NOT list_contains(seen, parent)
    GROUP BY origin, seen, depth
)
SELECT unnest(frontier) AS ancestor_concept_id, origin AS descendant_concept_id, depth AS min_levels_of_separation
FROM levels
