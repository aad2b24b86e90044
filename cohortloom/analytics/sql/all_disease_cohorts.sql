-- The new members per year of every standard SNOMED concept's cohort.
-- uses: code_ancestors, standard_codes
WITH members AS (
    SELECT root.concept_id, root.code AS concept_code, patient, year(min(start_date))::INT AS index_year
    FROM conditions
    JOIN code_ancestors below USING (code)
    JOIN standard_codes root ON root.concept_id = ancestor_concept_id
    WHERE below.vocabulary_id = 'SNOMED' AND root.vocabulary_id = 'SNOMED' AND patient IN (SELECT id FROM patients)
    GROUP BY ALL
)
SELECT concept_id, concept_code, index_year, count(*) AS n_new,
       sum(count(*)) OVER (PARTITION BY concept_id)::BIGINT AS n_cohort
FROM members
GROUP BY concept_id, concept_code, index_year
