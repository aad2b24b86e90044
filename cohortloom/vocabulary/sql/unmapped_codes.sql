-- The recorded codes without a standard concept.
-- uses: code_usage, standard_codes
SELECT source_table, used.code, n_rows, n_patients,
       if(count(own.concept_id) > 0, 'non_standard', 'unknown') AS reason,
       min(target.concept_id) AS maps_to_concept_id
FROM (FROM code_usage ANTI JOIN standard_codes USING (vocabulary_id, code)) used
LEFT JOIN concept own ON own.vocabulary_id = used.vocabulary_id AND own.concept_code = used.code
LEFT JOIN concept_relationship edge
       ON concept_id_1 = own.concept_id AND relationship_id = 'Maps to' AND edge.invalid_reason IS NULL
LEFT JOIN standard_codes target ON target.concept_id = concept_id_2
GROUP BY source_table, used.code, n_rows, n_patients
