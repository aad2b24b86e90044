-- The key of each encounter id.
SELECT id AS encounter, row_number() OVER (ORDER BY md5('0:' || id), id) AS visit_occurrence_id
FROM (SELECT DISTINCT id FROM encounters)
