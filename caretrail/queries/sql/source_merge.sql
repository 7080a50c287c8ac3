-- uses: judged_messages, record_ids
WITH loaded AS (SELECT kind, record_id FROM record_ids WHERE message_id IS NULL),
     winners AS (SELECT DISTINCT kind, record_id FROM judged_messages WHERE reason IS NULL)
SELECT 'src_' || name AS table_name,
       (SELECT count(message_id) FROM record_ids WHERE kind = name) AS delivered,
       (SELECT count() FROM judged_messages WHERE kind = name) AS messages,
       (SELECT count(reason) FROM judged_messages WHERE kind = name) AS rejected,
       (SELECT count() - count(DISTINCT record_id) FROM judged_messages WHERE kind = name AND reason IS NULL)
           AS superseded,
       (SELECT count() FROM (FROM winners EXCEPT FROM loaded) WHERE kind = name) AS inserted,
       (SELECT count() FROM (FROM winners INTERSECT FROM loaded) WHERE kind = name) AS updated,
       (SELECT count() FROM (FROM winners UNION FROM loaded) WHERE kind = name) AS merged_rows
FROM unnest(['patients', 'encounters', 'lab_orders', 'claims']) AS kinds(name)
