-- The export lines that a load keeps, with their values by header name.
-- uses: export_verdicts
SELECT batch_id, file_name, line_no, cell FROM export_verdicts WHERE reason IS NULL
