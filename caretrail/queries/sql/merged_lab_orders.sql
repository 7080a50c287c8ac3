-- uses: judged_lab_orders
SELECT * EXCLUDE (message_id, sent_at, reason) REPLACE (order_datetime::TIMESTAMP AS order_datetime)
FROM (FROM src_lab_orders UNION ALL BY NAME FROM judged_lab_orders WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY lab_order_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
