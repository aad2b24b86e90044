-- The merged visits.
-- uses: encounters_with_lead
SELECT lead_encounter, patient, encounterclass, min(first_day) AS visit_start_date,
       max(last_day) AS visit_end_date, count(*) AS n_encounters
FROM encounters_with_lead
GROUP BY ALL
