-- Per ingredient and condition group, the first diagnoses in the year before and the year after the first drug era.
-- uses: cdm_drug_era, merged_patients, code_ancestors, standard_codes
WITH starts AS (
    SELECT patient, ingredient_concept_id, min(drug_era_start_date) AS started,
           count(*) OVER (PARTITION BY ingredient_concept_id) AS n_exposed
    FROM cdm_drug_era JOIN merged_patients USING (patient)
    GROUP BY patient, ingredient_concept_id, deathdate
    HAVING least(deathdate, DATE '2025-01-01') - started >= 365
), onsets AS (
    SELECT patient, root.concept_id AS condition_concept_id, min(start_date) AS onset
    FROM conditions
    JOIN code_ancestors below USING (code)
    JOIN standard_codes root ON root.concept_id = ancestor_concept_id
    WHERE below.vocabulary_id = 'SNOMED' AND root.vocabulary_id = 'SNOMED'
    GROUP BY ALL
)
SELECT ingredient_concept_id, condition_concept_id, n_exposed, count(*) FILTER (WHERE onset < started) AS n_before,
       count(*) FILTER (WHERE onset > started) AS n_after, n_after / nullif(n_before, 0) AS sequence_ratio
FROM starts JOIN onsets USING (patient)
WHERE abs(onset - started) BETWEEN 1 AND 365
GROUP BY ingredient_concept_id, condition_concept_id, n_exposed
