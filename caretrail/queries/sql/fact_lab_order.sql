SELECT lab_order_id, encounter_id, patient_id, order_datetime::DATE AS order_date, lab_test, result_value,
       result_status, list_contains(['high', 'low', 'critical'], result_status)::INTEGER AS abnormal_flag
FROM src_lab_orders
