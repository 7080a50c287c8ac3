-- uses: mart_patient_journey
SELECT patient_id, risk_segment, total_lab_orders, abnormal_lab_orders,
       abnormal_lab_orders / nullif(total_lab_orders, 0) AS abnormal_share
FROM mart_patient_journey
