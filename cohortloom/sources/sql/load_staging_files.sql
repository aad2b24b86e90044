-- What a load keeps and rejects of each export file.
-- uses: export_records, export_verdicts
SELECT batch_id, file_name,
       count(body.line_no) FILTER (WHERE reason IS NULL) AS n_loaded,
       count(*) FILTER (WHERE reason IS NULL AND is_short) AS n_padded,
       count(reason) AS n_rejected,
       coalesce(sum(n_values) FILTER (WHERE reason IS NULL), 0)::BIGINT AS n_values
FROM export_records head LEFT JOIN export_verdicts body USING (batch_id, file_name)
WHERE head.line_no = 1 AND head.fields IS NOT NULL
GROUP BY ALL
