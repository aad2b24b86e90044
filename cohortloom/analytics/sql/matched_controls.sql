-- Each member with the candidate of the same stratum and rank.
-- uses: disease_cohort, merged_patients
WITH people AS (
    SELECT patient, gender, year(birthdate)::INT AS birth_year,
           patient IN (SELECT patient FROM disease_cohort) AS is_member
    FROM merged_patients
), ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY gender, birth_year, is_member ORDER BY md5('20240101:' || patient)) AS place
    FROM people
)
SELECT own.patient, index_date, own.gender, own.birth_year, control.patient AS control_patient
FROM disease_cohort JOIN ranked own USING (patient)
LEFT JOIN (FROM ranked WHERE NOT is_member) control USING (gender, birth_year, place)
