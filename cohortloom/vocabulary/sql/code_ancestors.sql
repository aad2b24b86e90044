-- Every code of a standard concept with each distinct concept at or above it.
-- uses: standard_codes
SELECT DISTINCT vocabulary_id, code, ancestor_concept_id
FROM standard_codes JOIN concept_ancestor ON descendant_concept_id = concept_id
