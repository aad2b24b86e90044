-- The differences between the supplied hierarchy and a breadth-first search of the edges.
WITH RECURSIVE nodes AS (
    SELECT concept_id FROM concept WHERE standard_concept IN ('S', 'C')
), edges AS (
    SELECT concept_id_1 AS child, concept_id_2 AS parent FROM concept_relationship
    WHERE relationship_id IN ('Is a', 'Has ingredient', 'Tradename of') AND invalid_reason IS NULL
      AND concept_id_2 IN (FROM nodes)
), levels(origin, frontier, seen, depth) AS (
    SELECT concept_id, [concept_id], [concept_id], 0 FROM nodes
    UNION ALL
    SELECT origin, list(DISTINCT parent), seen || list(DISTINCT parent), depth + 1
    FROM (SELECT *, unnest(frontier) AS child FROM levels) JOIN edges USING (child)
    WHERE NOT list_contains(seen, parent)
    GROUP BY origin, seen, depth
), derived AS (
    SELECT unnest(frontier) AS ancestor_concept_id, origin AS descendant_concept_id, depth FROM levels
)
SELECT ancestor_concept_id, descendant_concept_id, min_levels_of_separation AS supplied_levels,
       depth AS derived_levels,
       CASE WHEN supplied_levels IS NULL THEN 'missing' WHEN depth IS NULL THEN 'unsupported'
            ELSE 'wrong_level' END AS finding
FROM concept_ancestor FULL JOIN derived USING (ancestor_concept_id, descendant_concept_id)
WHERE min_levels_of_separation IS DISTINCT FROM depth
