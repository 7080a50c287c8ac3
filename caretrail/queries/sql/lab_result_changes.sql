SELECT lab_order_id, patient_id, lab_test, result_value, lag(lab_order_id) OVER series AS previous_lab_order_id,
       result_value - lag(result_value) OVER series AS value_change,
       (epoch_us(order_datetime) - epoch_us(lag(order_datetime) OVER series)) / 3600e6 AS hours_since_previous
FROM src_lab_orders
WINDOW series AS (PARTITION BY patient_id, lab_test ORDER BY order_datetime, lab_order_id)
