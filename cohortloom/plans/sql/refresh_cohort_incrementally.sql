-- Each member's index date from all exports, against that from the exports before 2021.
-- uses: disease_diagnoses
SELECT patient, min(start_date) AS index_date,
       min(start_date) FILTER (WHERE year(exported_on) < 2021) AS previous_index_date,
       CASE WHEN year(min(exported_on)) >= 2021 THEN 'new'
            WHEN index_date IS DISTINCT FROM previous_index_date THEN 'moved' ELSE 'same' END AS change_kind
FROM disease_diagnoses
GROUP BY patient
