-- The rejected export lines with their reasons.
-- uses: export_verdicts
SELECT batch_id, file_name, line_no, line_text, reason, if(reason = 'bad_value', bad_column, NULL) AS bad_column
FROM export_verdicts
WHERE reason IS NOT NULL
