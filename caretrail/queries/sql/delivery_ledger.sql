-- uses: delivered_patients, delivered_encounters, delivered_lab_orders, delivered_claims
WITH after_1 AS (
    WITH feed_patients AS (FROM delivered_patients WHERE delivery_no <= 1),
         feed_encounters AS (FROM delivered_encounters WHERE delivery_no <= 1),
         feed_lab_orders AS (FROM delivered_lab_orders WHERE delivery_no <= 1),
         feed_claims AS (FROM delivered_claims WHERE delivery_no <= 1)
    FROM (${message_statuses})
),
after_2 AS (
    WITH feed_patients AS (FROM delivered_patients WHERE delivery_no <= 2),
         feed_encounters AS (FROM delivered_encounters WHERE delivery_no <= 2),
         feed_lab_orders AS (FROM delivered_lab_orders WHERE delivery_no <= 2),
         feed_claims AS (FROM delivered_claims WHERE delivery_no <= 2)
    FROM (${message_statuses})
),
after_3 AS (
    WITH feed_patients AS (FROM delivered_patients WHERE delivery_no <= 3),
         feed_encounters AS (FROM delivered_encounters WHERE delivery_no <= 3),
         feed_lab_orders AS (FROM delivered_lab_orders WHERE delivery_no <= 3),
         feed_claims AS (FROM delivered_claims WHERE delivery_no <= 3)
    FROM (${message_statuses})
)
SELECT table_name, delivery_no, message_id, own.record_id, own.status AS first_status, after_3.status AS final_status
FROM (FROM after_1 UNION ALL FROM after_2 WHERE delivery_no = 2 UNION ALL FROM after_3 WHERE delivery_no = 3) own
JOIN after_3 USING (table_name, delivery_no, message_id)
