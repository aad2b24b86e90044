-- C-reactive protein results from 2015 to 2024, by gender and year.
-- uses: cdm_measurement, cdm_person
SELECT gender_source_value, year(measurement_date)::INT AS measurement_year, count(*) AS n_rows,
       count(DISTINCT person_id) AS n_persons, avg(value_as_number) AS mean_value
FROM cdm_measurement JOIN cdm_person USING (person_id)
WHERE measurement_source_value = '1988-5' AND year(measurement_date) BETWEEN 2015 AND 2024
GROUP BY ALL
