-- The totals of a load of all export files, per table.
-- uses: load_staging_files
SELECT regexp_replace(file_name, '\.csv$', '') AS table_name, count(*) AS n_files, max(batch_id) AS last_batch_id,
       sum(n_loaded)::BIGINT AS n_rows, sum(n_rejected)::BIGINT AS n_rejected
FROM load_staging_files
GROUP BY ALL
