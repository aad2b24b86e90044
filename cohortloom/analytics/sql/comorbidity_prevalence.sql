-- The share of members who ever had each comorbidity.
-- uses: member_comorbidities
SELECT comorbidity, snomed_code, concept_id, if(concept_id IS NULL, NULL, count(has_it)) AS n_with,
       count(*) AS n_cohort, round_even(n_with::DOUBLE * 10000 / n_cohort, 0) / 10000 AS prevalence
FROM member_comorbidities
GROUP BY comorbidity, snomed_code, concept_id
