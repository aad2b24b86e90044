-- The person register after the export batches are merged into it.
-- uses: merged_patients, person_keys, latest_export_lines
WITH stored AS (
    SELECT patient, person_id, struct_pack(birthdate, deathdate, gender, race, ethnicity) AS was
    FROM merged_patients JOIN person_keys USING (patient)
), incoming AS (
    SELECT id AS patient, batch_id,
           {birthdate: cell['BIRTHDATE']::DATE, deathdate: cell['DEATHDATE']::DATE, gender: cell['GENDER'],
            race: cell['RACE'], ethnicity: cell['ETHNICITY']} AS sent
    FROM latest_export_lines WHERE file_name = 'patients.csv'
)
SELECT patient,
       coalesce(person_id, count(person_id) OVER ()
                + row_number() OVER (PARTITION BY person_id ORDER BY md5('0:' || patient))) AS person_id,
       unnest(coalesce(sent, was)),
       CASE WHEN person_id IS NULL THEN 'inserted'
            WHEN batch_id IS NOT NULL AND sent IS DISTINCT FROM was THEN 'updated' ELSE 'unchanged' END AS action,
       batch_id
FROM stored FULL JOIN incoming USING (patient)
