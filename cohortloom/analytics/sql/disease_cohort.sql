-- The members and their index dates.
-- uses: disease_diagnoses
SELECT patient, min(start_date) AS index_date FROM disease_diagnoses GROUP BY patient
