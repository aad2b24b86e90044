-- Every line below a valid header, with its values by header name and the reason to reject it, if any.
-- uses: export_records, export_values
WITH content AS (
    SELECT batch_id, file_name, line_no, count(*) AS n_values,
           map_from_entries(list(row(name, text))) AS cell,
           arg_min(name, place) FILTER (WHERE NOT is_valid) AS bad_column
    FROM export_values GROUP BY ALL
)
SELECT line.batch_id, line.file_name, line.line_no, line.line_text, cell, bad_column,
       coalesce(n_values, 0) AS n_values, len(line.fields) < len(head.fields) AS is_short,
       CASE WHEN line.fields IS NULL THEN 'bad_quoting'
            WHEN len(line.fields) > len(head.fields) THEN 'too_many_fields'
            WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
FROM export_records line
LEFT JOIN content USING (batch_id, file_name, line_no)
JOIN export_records head
  ON head.batch_id = line.batch_id AND head.file_name = line.file_name AND head.line_no = 1
WHERE line.line_no <> 1 AND head.fields IS NOT NULL
