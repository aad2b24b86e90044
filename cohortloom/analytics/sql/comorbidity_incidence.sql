-- Prevalent and incident cases, and the person-time at risk.
-- uses: member_comorbidities, study_comorbidities
WITH followed AS (
    SELECT *, least(deathdate, DATE '2025-01-01') AS last_day,
           CASE WHEN onset <= index_date THEN 'prevalent' WHEN onset <= last_day THEN 'incident'
                ELSE 'free' END AS course
    FROM member_comorbidities WHERE index_date <= last_day
)
SELECT comorbidity, count(*) FILTER (WHERE course = 'prevalent') AS n_prevalent,
       count(*) FILTER (WHERE course <> 'prevalent') AS n_at_risk,
       count(*) FILTER (WHERE course = 'incident') AS n_incident,
       sum(CASE course WHEN 'incident' THEN onset - index_date WHEN 'free' THEN last_day - index_date
                       ELSE 0 END)::BIGINT AS person_days,
       n_incident * 365250 / nullif(person_days, 0) AS rate_per_1000_years
FROM (SELECT comorbidity FROM study_comorbidities WHERE concept_id IS NOT NULL) LEFT JOIN followed USING (comorbidity)
GROUP BY comorbidity
