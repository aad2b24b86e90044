-- The valid 'Maps to' edges to current standard concepts.
SELECT s.concept_id AS source_concept_id, s.concept_code AS source_code, s.vocabulary_id AS source_vocabulary_id,
       s.domain_id AS source_domain_id, t.concept_id AS target_concept_id, t.concept_name AS target_concept_name,
       t.vocabulary_id AS target_vocabulary_id, t.domain_id AS target_domain_id
FROM concept_relationship edge
JOIN concept s ON s.concept_id = concept_id_1
JOIN concept t ON t.concept_id = concept_id_2
WHERE relationship_id = 'Maps to' AND edge.invalid_reason IS NULL
  AND t.standard_concept = 'S' AND t.invalid_reason IS NULL
