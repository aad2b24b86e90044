-- The sites' own mappings that cannot be used.
-- uses: checked_local_mappings
SELECT * FROM checked_local_mappings WHERE problem IS NOT NULL
