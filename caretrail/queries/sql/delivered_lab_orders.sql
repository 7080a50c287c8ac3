SELECT * EXCLUDE (delivery_no), min(delivery_no) AS delivery_no
FROM (
    SELECT *, 1 AS delivery_no FROM feed_lab_orders
    UNION ALL SELECT *, if(sent_at < '2026-07-28', 2, 3) FROM later_lab_orders
)
GROUP BY ALL
