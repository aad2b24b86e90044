-- The prevalence of every condition group inside and outside the cohort.
-- uses: disease_cohort, merged_patients, code_ancestors
WITH people AS (
    SELECT patient, patient IN (SELECT patient FROM disease_cohort) AS is_member FROM merged_patients
), counted AS (
    SELECT ancestor_concept_id AS concept_id, count(DISTINCT patient) FILTER (WHERE is_member) AS n_members_with,
           count(DISTINCT patient) FILTER (WHERE NOT is_member) AS n_others_with
    FROM conditions JOIN people USING (patient) JOIN code_ancestors USING (code)
    WHERE vocabulary_id = 'SNOMED' GROUP BY ALL
), shares AS (
    SELECT *, n_members_with / (SELECT nullif(count(*), 0) FROM people WHERE is_member) AS member_prevalence,
           n_others_with / (SELECT nullif(count(*), 0) FROM people WHERE NOT is_member) AS other_prevalence
    FROM counted
)
SELECT *, member_prevalence / nullif(other_prevalence, 0) AS prevalence_ratio FROM shares
