-- uses: checked_patients, judged_encounters, judged_lab_orders, judged_claims
SELECT table_name, delivery_no, message_id, record_id,
       ifnull(reason, if(row_number() OVER latest = 1, 'current', 'superseded')) AS status
FROM (
    SELECT 'src_patients' AS table_name, patient_id AS record_id, * FROM checked_patients
    UNION ALL BY NAME SELECT 'src_encounters' AS table_name, encounter_id AS record_id, * FROM judged_encounters
    UNION ALL BY NAME SELECT 'src_lab_orders' AS table_name, lab_order_id AS record_id, * FROM judged_lab_orders
    UNION ALL BY NAME SELECT 'src_claims' AS table_name, claim_id AS record_id, * FROM judged_claims
)
WINDOW latest AS (PARTITION BY table_name, record_id, reason ORDER BY sent_at DESC, message_id DESC, delivery_no DESC)
