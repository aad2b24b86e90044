-- The ingredient concepts of the default study, with their classes.
WITH named AS (
    SELECT 'DMARD' AS drug_class,
           unnest(['methotrexate', 'hydroxychloroquine', 'sulfasalazine', 'leflunomide']) AS ingredient
    UNION ALL
    SELECT 'biologic', unnest(['adalimumab', 'etanercept', 'infliximab', 'rituximab', 'tocilizumab', 'abatacept'])
)
SELECT concept_id AS ingredient_concept_id, ingredient, drug_class
FROM named JOIN concept ON lower(concept_name) = ingredient
WHERE vocabulary_id = 'RxNorm' AND concept_class_id = 'Ingredient' AND standard_concept = 'S'
