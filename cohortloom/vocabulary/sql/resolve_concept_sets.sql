-- The concepts that each term of the default study resolves to and covers.
-- uses: standard_codes, study_ingredients
WITH coded(set_kind, term, vocabulary) AS (
    SELECT 'disease', '69896004', 'SNOMED'
    UNION ALL SELECT 'comorbidity', unnest(['49601007', '64859006', '35489007', '73211009']), 'SNOMED'
    UNION ALL SELECT 'marker', unnest(['1988-5', '4537-7']), 'LOINC'
), resolved AS (
    SELECT set_kind, term, min(concept_id) AS concept_id
    FROM coded LEFT JOIN standard_codes ON code = term AND vocabulary_id = vocabulary GROUP BY ALL
    UNION ALL SELECT drug_class, ingredient, ingredient_concept_id FROM study_ingredients
)
SELECT set_kind, term, concept_id, if(set_kind = 'marker', concept_id, descendant_concept_id) AS covered_concept_id
FROM resolved LEFT JOIN concept_ancestor ON ancestor_concept_id = concept_id AND set_kind <> 'marker'
