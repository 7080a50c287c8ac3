-- uses: checked_patients, judged_encounters, judged_lab_orders, judged_claims
SELECT 'patients' AS kind, message_id, patient_id AS record_id, reason FROM checked_patients
UNION ALL SELECT 'encounters', message_id, encounter_id, reason FROM judged_encounters
UNION ALL SELECT 'lab_orders', message_id, lab_order_id, reason FROM judged_lab_orders
UNION ALL SELECT 'claims', message_id, claim_id, reason FROM judged_claims
