-- The members with an event at or under each concept, per table and time window.
-- uses: known_patient_events, standard_codes, code_ancestors, disease_cohort
WITH above(vocabulary_id, code, concept_id) AS (FROM standard_codes UNION FROM code_ancestors),
counted AS (
    SELECT table_name,
           CASE WHEN event_date - index_date >= 365 THEN 'later' WHEN event_date >= index_date THEN 'first_year'
                WHEN index_date - event_date <= 365 THEN 'year_before' ELSE 'earlier' END AS time_window,
           concept_id, count(DISTINCT patient) AS n_persons
    FROM known_patient_events JOIN disease_cohort USING (patient) JOIN above USING (vocabulary_id, code)
    WHERE event_date IS NOT NULL AND index_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, n_persons / n_cohort AS share FROM counted, (SELECT count(index_date) AS n_cohort FROM disease_cohort)
