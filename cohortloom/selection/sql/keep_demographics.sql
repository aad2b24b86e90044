-- The patient rows within the default state and age range.
SELECT id, birthdate, deathdate, gender, state_name,
       (2025 - year(birthdate) - (dayofyear(birthdate) > 1)::INT)::INT AS age
FROM patients
WHERE state_name = 'Massachusetts' AND birthdate > DATE '1904-01-01' AND birthdate <= DATE '1980-01-01'
