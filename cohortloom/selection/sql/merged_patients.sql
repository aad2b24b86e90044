-- One row per patient id, with each column's least value.
SELECT id AS patient, min(birthdate) AS birthdate, min(deathdate) AS deathdate, min(gender) AS gender,
       min(race) AS race, min(ethnicity) AS ethnicity, min(state_name) AS state_name
FROM patients
GROUP BY id
