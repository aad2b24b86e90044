-- Every standard concept by vocabulary and code.
SELECT vocabulary_id, concept_code AS code, concept_id FROM concept WHERE standard_concept = 'S'
