-- Everyone with the exact disease code, listed as a patient or not.
SELECT DISTINCT patient FROM conditions WHERE code = '69896004' AND patient IS NOT NULL
