-- Of the accepted lines with the same file name and Id, the one delivered last.
-- uses: accepted_export_lines
SELECT file_name, batch_id, cell['Id'] AS id, cell
FROM accepted_export_lines
WHERE cell['Id'] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, cell['Id'] ORDER BY batch_id DESC, line_no DESC) = 1
