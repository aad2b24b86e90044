-- The patients who pass each of the default keep rules.
-- uses: keep_ever_diagnosed
SELECT 'has_marital' AS rule_name, id AS patient FROM patients WHERE marital IS NOT NULL
UNION SELECT 'married', id FROM patients WHERE marital = 'M'
UNION SELECT 'had_disease', id FROM keep_ever_diagnosed
