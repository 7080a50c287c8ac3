WITH gaps AS (
    SELECT 'feed_patients' AS table_name, count() AS total_rows,
           count() - count(COLUMNS(* EXCLUDE (message_id, sent_at)))
    FROM feed_patients
    UNION ALL BY NAME
    SELECT 'feed_encounters' AS table_name, count() AS total_rows,
           count() - count(COLUMNS(* EXCLUDE (message_id, sent_at)))
    FROM feed_encounters
    UNION ALL BY NAME
    SELECT 'feed_lab_orders' AS table_name, count() AS total_rows,
           count() - count(COLUMNS(* EXCLUDE (message_id, sent_at)))
    FROM (SELECT * REPLACE (if(isnan(result_value), NULL, result_value) AS result_value) FROM feed_lab_orders)
    UNION ALL BY NAME
    SELECT 'feed_claims' AS table_name, count() AS total_rows,
           count() - count(COLUMNS(* EXCLUDE (message_id, sent_at)))
    FROM (SELECT * REPLACE (if(isnan(allowed_amount), NULL, allowed_amount) AS allowed_amount) FROM feed_claims)
)
SELECT table_name, column_name, total_rows, null_rows, null_rows = 0 AS passed
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE null_rows)
