-- The patient rows of those whose disease is active at the end of the record.
SELECT *
FROM (
    SELECT id, birthdate, deathdate, gender, state_name, least(deathdate, DATE '2025-01-01') AS record_end
    FROM patients
)
WHERE EXISTS (
    FROM conditions
    WHERE patient = id AND code = '69896004' AND start_date <= record_end
      AND (stop_date IS NULL OR stop_date > record_end)
)
