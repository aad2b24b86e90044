-- The care site table.
-- uses: latest_export_lines
SELECT row_number() OVER (ORDER BY md5('0:' || id), id) AS care_site_id, id AS care_site_source_value,
       cell['NAME'] AS care_site_name
FROM latest_export_lines
WHERE file_name = 'organizations.csv'
