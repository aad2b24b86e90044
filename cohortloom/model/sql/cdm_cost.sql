-- The cost table, without its row numbers.
-- uses: merged_encounters
SELECT *, (total_charge::DECIMAL(19, 2) - paid_by_payer)::DECIMAL(19, 2) AS paid_by_patient
FROM (
    SELECT 'Visit' AS cost_domain_id, patient, encounter, code, start_time::DATE AS event_date,
           total_claim_cost AS total_charge, payer_coverage AS paid_by_payer
    FROM merged_encounters
    UNION ALL SELECT 'Drug', patient, encounter, code, start_time::DATE, totalcost, payer_coverage FROM medications
    UNION ALL SELECT 'Procedure', patient, encounter, code, start_time::DATE, base_cost, NULL FROM patient_procedures
)
WHERE patient IN (SELECT id FROM patients)
