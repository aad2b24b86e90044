-- Each member's mean log C-reactive protein before, soon after and long after diagnosis.
-- uses: disease_progression
SELECT patient,
       avg(ln(value_as_number)) FILTER (WHERE days_from_index BETWEEN -180 AND 0) AS level_before,
       avg(ln(value_as_number)) FILTER (WHERE days_from_index BETWEEN 1 AND 180) AS level_early,
       avg(ln(value_as_number)) FILTER (WHERE days_from_index BETWEEN 181 AND 730) AS level_late
FROM disease_progression
WHERE marker = 'C-reactive protein' AND value_as_number > 0
GROUP BY patient
HAVING level_before + level_early + level_late IS NOT NULL
