-- Prevalence by gender and decade of age at diagnosis.
-- uses: member_comorbidities
SELECT comorbidity, if(gender IN ('F', 'M'), gender, 'unknown') AS gender,
       (floor((year(index_date) - year(birthdate)) / 10) * 10)::INT AS age_band, count(*) AS n_members,
       if(min(concept_id) IS NULL, NULL, count(has_it)) AS n_with, n_with / n_members AS prevalence
FROM member_comorbidities
GROUP BY 1, 2, 3
