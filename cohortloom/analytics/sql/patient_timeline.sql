-- Each member's numbered events.
-- uses: disease_cohort, known_patient_events
SELECT patient, row_number() OVER history AS event_no, event_date, event_kind, code,
       (event_date - index_date)::INT AS days_from_index,
       (event_date - lag(event_date) OVER history)::INT AS days_since_previous
FROM known_patient_events JOIN disease_cohort USING (patient)
WHERE event_date IS NOT NULL
WINDOW history AS (PARTITION BY patient ORDER BY event_date, event_kind, code NULLS LAST)
