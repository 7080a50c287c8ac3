-- uses: checked_lab_orders
SELECT lab_order_id, patient_id, risk_segment, lab_test, result_value,
       order_datetime::TIMESTAMP AS order_datetime, sent_at
FROM checked_lab_orders LEFT JOIN src_patients USING (patient_id)
WHERE reason IS NULL AND result_status = 'critical'
QUALIFY row_number() OVER (PARTITION BY lab_order_id ORDER BY sent_at, message_id) = 1
