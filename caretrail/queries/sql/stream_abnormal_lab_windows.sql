-- uses: checked_lab_orders
SELECT time_bucket(INTERVAL 6 HOUR, ordered) - to_hours(earlier) AS window_start, lab_test, count() AS results,
       count() FILTER (result_status IN ('high', 'low', 'critical')) AS abnormal_results,
       count() FILTER (result_status = 'critical') AS critical_results
FROM (SELECT *, TRY_CAST(order_datetime AS TIMESTAMP) AS ordered FROM checked_lab_orders WHERE reason IS NULL),
     unnest([0, 6, 12, 18]) AS shifts(earlier)
WHERE sent_at <= ordered + INTERVAL 72 HOUR
GROUP BY ALL
