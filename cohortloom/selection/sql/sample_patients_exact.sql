-- Half of the patients, in the order of a seeded hash.
SELECT id AS patient, row_number() OVER (ORDER BY md5('20240101:' || id), id) AS draw_rank
FROM (SELECT DISTINCT id FROM patients)
QUALIFY draw_rank <= count(*) OVER () // 2
