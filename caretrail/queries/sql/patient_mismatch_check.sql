SELECT table_name, record_id, encounter_id, record.patient_id AS record_patient_id,
       encounter.patient_id AS encounter_patient_id
FROM (
    SELECT 'src_lab_orders' AS table_name, lab_order_id AS record_id, encounter_id, patient_id FROM src_lab_orders
    UNION ALL SELECT 'src_claims', claim_id, encounter_id, patient_id FROM src_claims
) record
JOIN src_encounters encounter USING (encounter_id)
WHERE record.patient_id <> encounter.patient_id
