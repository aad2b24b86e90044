-- The typed rows of all claim transaction files.
-- uses: accepted_export_lines
SELECT batch_id, line_no, cell['Id'] AS id, cell['CLAIMID'] AS claim, cell['PATIENTID'] AS patient,
       cell['TYPE'] AS transaction_type, cell['AMOUNT']::DECIMAL(18, 2) AS amount, cell['NOTES'] AS notes
FROM accepted_export_lines
WHERE file_name = 'claims_transactions.csv'
