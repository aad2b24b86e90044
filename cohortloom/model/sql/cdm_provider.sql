-- The provider table.
-- uses: latest_export_lines, cdm_care_site, standard_codes
WITH providers AS (
    SELECT row_number() OVER (ORDER BY md5('0:' || id), id) AS provider_id, id AS provider_source_value,
           cell['NAME'] AS provider_name, cell['ORGANIZATION'] AS organization, cell['GENDER'] AS gender
    FROM latest_export_lines WHERE file_name = 'providers.csv'
)
SELECT provider_id, provider_source_value, provider_name, organization, care_site_id, care_site_name,
       (SELECT coalesce(min(concept_id), 0) FROM standard_codes
        WHERE vocabulary_id = 'Gender' AND code = gender) AS gender_concept_id,
       gender AS gender_source_value
FROM providers LEFT JOIN cdm_care_site ON care_site_source_value = organization
