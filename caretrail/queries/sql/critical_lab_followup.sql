SELECT lab_order_id, patient_id, lab_test, first(later_id ORDER BY hours_later, later_id) AS repeat_lab_order_id,
       min(hours_later) AS hours_to_repeat, min(hours_later) FILTER (later_status = 'normal') AS hours_to_normal
FROM (
    SELECT alarm.*, later.lab_order_id AS later_id, later.result_status AS later_status,
           (epoch_us(later.order_datetime) - epoch_us(alarm.order_datetime)) / 3600e6 AS hours_later
    FROM src_lab_orders alarm
    LEFT JOIN src_lab_orders later
      ON later.patient_id = alarm.patient_id AND later.lab_test = alarm.lab_test
     AND later.order_datetime > alarm.order_datetime
    WHERE alarm.result_status = 'critical'
)
GROUP BY ALL
