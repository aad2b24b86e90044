-- The typed rows of all patient files.
-- uses: accepted_export_lines
SELECT batch_id, line_no, cell['Id'] AS id, cell['BIRTHDATE']::DATE AS birthdate,
       cell['DEATHDATE']::DATE AS deathdate, cell['MARITAL'] AS marital, cell['RACE'] AS race,
       cell['ETHNICITY'] AS ethnicity, cell['GENDER'] AS gender, cell['ADDRESS'] AS address,
       cell['CITY'] AS city, cell['STATE'] AS state_name, cell['ZIP'] AS zip
FROM accepted_export_lines
WHERE file_name = 'patients.csv'
