-- The non-textual observations of known patients, with the value as a finite number if it is one.
SELECT *,
       CASE WHEN regexp_full_match(obs_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(TRY_CAST(obs_value AS DOUBLE))
            THEN TRY_CAST(obs_value AS DOUBLE) END AS value_as_number
FROM observations
WHERE coalesce(obs_type, '') NOT IN ('text', 'string', 'social-history') AND patient IN (SELECT id FROM patients)
