-- What a load of the next release keeps and leaves out, per table.
-- uses: release_records
WITH tables AS (
    SELECT unnest(['concept', 'vocabulary', 'domain', 'concept_class', 'relationship', 'concept_synonym',
                   'drug_strength', 'concept_relationship', 'concept_ancestor']) AS table_name
), files AS (
    SELECT table_name, upper(table_name) || '.csv' AS file_name FROM tables
    UNION ALL SELECT 'concept', 'CONCEPT_CPT4.csv'
), found AS (
    SELECT file_name, file_name AS found_file FROM vocab_lines WHERE line_no = 1 AND line_text <> ''
), lines AS (
    SELECT *, NOT is_rejected AND NOT is_nameless AS is_kept,
           cell['amount_value'] IS NOT NULL
               AND NOT (regexp_full_match(cell['amount_value'], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                        AND TRY_CAST(cell['amount_value'] AS DECIMAL(38, 10)) IS NOT NULL) AS loses_amount
    FROM release_records
)
SELECT table_name, count(DISTINCT found_file) AS n_files, count(*) FILTER (WHERE is_kept) AS n_rows,
       count(*) FILTER (WHERE is_rejected) AS n_rejected, count(*) FILTER (WHERE is_nameless) AS n_nameless,
       coalesce(sum(cardinality(cell)::BIGINT - loses_amount::INT) FILTER (WHERE is_kept), 0)::BIGINT AS n_values
FROM files LEFT JOIN found USING (file_name) LEFT JOIN lines USING (file_name)
GROUP BY ALL
