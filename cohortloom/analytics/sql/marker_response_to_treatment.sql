-- Each member's baseline and follow-up value per marker.
-- uses: disease_progression, time_to_first_treatment
WITH daily AS (
    SELECT patient, marker, first_agent, (measurement_date - first_treatment_date)::INT AS day_no,
           avg(value_as_number) AS level
    FROM disease_progression JOIN time_to_first_treatment USING (patient)
    WHERE value_as_number IS NOT NULL GROUP BY ALL
), baseline AS (
    FROM daily WHERE day_no BETWEEN -180 AND 0
    QUALIFY row_number() OVER (PARTITION BY patient, marker ORDER BY day_no DESC) = 1
), followup AS (
    FROM daily WHERE day_no BETWEEN 90 AND 365
    QUALIFY row_number() OVER (PARTITION BY patient, marker ORDER BY abs(day_no - 180), day_no) = 1
)
SELECT patient, marker, baseline.first_agent, baseline.day_no AS baseline_day, baseline.level AS baseline_value,
       followup.day_no AS followup_day, followup.level AS followup_value,
       followup.level / nullif(baseline.level, 0) AS value_ratio
FROM baseline LEFT JOIN followup USING (patient, marker)
