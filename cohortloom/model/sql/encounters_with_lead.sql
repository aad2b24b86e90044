-- Each dated encounter with its span and the encounter that leads its merged visit.
-- uses: merged_encounters
WITH spans AS (
    SELECT *, start_time::DATE AS first_day, greatest(start_time, stop_time)::DATE AS last_day
    FROM merged_encounters WHERE start_time IS NOT NULL
), marked AS (
    SELECT *, first_day - max(last_day) OVER (
               PARTITION BY patient, encounterclass ORDER BY start_time, encounter
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) <= 1 AS continues
    FROM spans
)
SELECT *, last_value(if(continues, NULL, encounter) IGNORE NULLS) OVER (
           PARTITION BY patient, encounterclass ORDER BY start_time, encounter) AS lead_encounter
FROM marked
