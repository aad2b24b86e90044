-- Every non-empty line below the header of a vocabulary file, with its non-empty values by header name.
WITH split AS (
    SELECT file_name, line_no, string_split(line_text, chr(9)) AS fields FROM vocab_lines WHERE line_text <> ''
), cells AS (
    SELECT file_name, line_no, unnest(fields) AS text, generate_subscripts(fields, 1) AS place FROM split
), names AS (
    SELECT file_name, text AS name, min(place) AS place FROM cells WHERE line_no = 1 GROUP BY ALL
), content AS (
    SELECT file_name, line_no, map_from_entries(list(row(name, text))) AS cell,
           bool_or(regexp_matches(name, 'concept_id|levels')
                   AND NOT (regexp_full_match(text, '[+-]?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL)) AS bad_id
    FROM cells JOIN names USING (file_name, place) WHERE text <> '' GROUP BY ALL
)
SELECT line.file_name, line.line_no, cell, len(line.fields) > len(head.fields) AS too_long,
       too_long OR coalesce(bad_id, false) AS is_rejected,
       NOT is_rejected AND line.file_name = 'CONCEPT_CPT4.csv' AND cell['concept_name'] IS NULL AS is_nameless
FROM split line
LEFT JOIN content USING (file_name, line_no)
JOIN split head ON head.file_name = line.file_name AND head.line_no = 1
WHERE line.line_no <> 1
