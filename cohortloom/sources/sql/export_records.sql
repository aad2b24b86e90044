-- Every non-empty export line with its unquoted fields, which are null if the quoting is broken.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
       END AS fields
FROM export_lines
WHERE line_text <> ''
