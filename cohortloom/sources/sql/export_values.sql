-- Every non-empty value under the first column of each header name, and whether it is valid for its type.
-- uses: export_records
WITH cells AS (
    SELECT batch_id, file_name, line_no, unnest(fields) AS text, generate_subscripts(fields, 1) AS place
    FROM export_records
), names AS (
    SELECT batch_id, file_name, text AS name, min(place) AS place FROM cells WHERE line_no = 1 GROUP BY ALL
)
SELECT batch_id, file_name, line_no, place, name, text,
       CASE WHEN name IN ('BIRTHDATE', 'DEATHDATE') OR (name IN ('START', 'STOP') AND file_name = 'conditions.csv')
                THEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND try_strptime(text, '%Y-%m-%d') IS NOT NULL
            WHEN name IN ('DATE', 'START', 'STOP')
                THEN length(text) = 20 AND try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
            WHEN name IN ('TOTAL_CLAIM_COST', 'TOTALCOST', 'BASE_COST', 'PAYER_COVERAGE', 'AMOUNT')
                THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
                     AND TRY_CAST(text AS DECIMAL(18, 2)) IS NOT NULL
            ELSE true END AS is_valid
FROM cells JOIN names USING (batch_id, file_name, place)
WHERE line_no <> 1 AND text <> ''
