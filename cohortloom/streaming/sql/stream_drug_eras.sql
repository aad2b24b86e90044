-- The drug eras of all records, however they arrived.
-- uses: cdm_drug_era
SELECT * FROM cdm_drug_era
