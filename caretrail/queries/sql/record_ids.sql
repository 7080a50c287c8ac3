-- Every loaded and delivered row; a loaded one has no message_id.
SELECT 'patients' AS kind, patient_id AS record_id, message_id FROM feed_patients
UNION ALL SELECT 'encounters', encounter_id, message_id FROM feed_encounters
UNION ALL SELECT 'lab_orders', lab_order_id, message_id FROM feed_lab_orders
UNION ALL SELECT 'claims', claim_id, message_id FROM feed_claims
UNION ALL SELECT 'patients', patient_id, NULL FROM src_patients
UNION ALL SELECT 'encounters', encounter_id, NULL FROM src_encounters
UNION ALL SELECT 'lab_orders', lab_order_id, NULL FROM src_lab_orders
UNION ALL SELECT 'claims', claim_id, NULL FROM src_claims
