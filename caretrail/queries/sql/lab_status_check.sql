SELECT lab_order_id, lab_test, result_value, result_status,
       CASE WHEN result_value < normal_low THEN 'low' WHEN result_value > normal_high THEN 'high'
            ELSE 'normal' END AS range_status
FROM src_lab_orders JOIN lab_ranges USING (lab_test)
WHERE result_status IN ('normal', 'high', 'low', 'critical')
  AND result_status <> range_status
  AND NOT (result_status = 'critical' AND range_status = 'high')
