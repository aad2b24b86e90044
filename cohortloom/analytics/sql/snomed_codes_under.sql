-- Every standard SNOMED root code with the codes at or under its least concept.
-- uses: standard_codes, code_ancestors
SELECT root.code AS root_code, below.code
FROM (SELECT code, min(concept_id) AS concept_id FROM standard_codes WHERE vocabulary_id = 'SNOMED' GROUP BY code) root
JOIN code_ancestors below ON ancestor_concept_id = root.concept_id AND below.vocabulary_id = 'SNOMED'
