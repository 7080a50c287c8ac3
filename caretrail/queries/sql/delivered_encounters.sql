SELECT * EXCLUDE (delivery_no), min(delivery_no) AS delivery_no
FROM (
    SELECT *, 1 AS delivery_no FROM feed_encounters
    UNION ALL SELECT *, if(sent_at < '2026-07-28', 2, 3) FROM later_encounters
)
GROUP BY ALL
