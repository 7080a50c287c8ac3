-- uses: readable_times
SELECT DISTINCT *,
       CASE WHEN (lab_order_id || encounter_id || patient_id || order_datetime || lab_test || result_value
                  || result_status) IS NULL OR isnan(result_value)
            THEN 'null_value'
            WHEN isinf(result_value) OR order_datetime NOT IN (FROM readable_times) THEN 'bad_value'
       END AS reason
FROM feed_lab_orders
