-- The study's results over the drawn patients only.
-- uses: drawn_patients, member_comorbidities, stored_progression, treatment_exposures, time_to_first_treatment
SELECT comorbidity, snomed_code, concept_id, if(concept_id IS NULL, NULL, count(has_it)) AS n_with,
       count(*) AS n_cohort, round_even(n_with::DOUBLE * 10000 / n_cohort, 0) / 10000 AS prevalence,
       (SELECT count(*) FROM stored_progression JOIN drawn_patients USING (patient)) AS n_progression,
       (SELECT count(*) FROM treatment_exposures JOIN drawn_patients USING (patient)) AS n_exposures,
       (SELECT count(*) FROM time_to_first_treatment JOIN drawn_patients USING (patient)) AS n_treated
FROM member_comorbidities JOIN drawn_patients USING (patient)
GROUP BY comorbidity, snomed_code, concept_id
