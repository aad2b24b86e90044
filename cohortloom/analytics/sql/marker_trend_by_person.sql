-- Each member's least-squares line per marker.
-- uses: disease_progression
SELECT patient, marker, count(*) AS n_readings,
       regr_slope(value_as_number, days_from_index / 365.25) AS slope_per_year,
       regr_intercept(value_as_number, days_from_index / 365.25) AS value_at_index
FROM disease_progression
WHERE value_as_number IS NOT NULL AND days_from_index >= 0
GROUP BY patient, marker
HAVING count(*) >= 3 AND count(DISTINCT days_from_index) >= 2
