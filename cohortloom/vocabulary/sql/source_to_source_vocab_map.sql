-- Every concept as its own target.
SELECT concept_id AS source_concept_id, concept_code AS source_code, concept_name AS source_code_description,
       vocabulary_id AS source_vocabulary_id, domain_id AS source_domain_id,
       invalid_reason AS source_invalid_reason, concept_id AS target_concept_id,
       standard_concept AS target_standard_concept
FROM concept
