-- The measurement table without its keys.
-- uses: cdm_measurement
SELECT patient, encounter, measurement_concept_id, measurement_date, value_as_number, unit_concept_id,
       measurement_source_value
FROM cdm_measurement
