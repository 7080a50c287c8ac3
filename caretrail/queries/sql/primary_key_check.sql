-- uses: record_ids
SELECT 'src_' || kind AS table_name, record_id AS key_value, count() AS occurrences,
       count(DISTINCT message_id) AS messages, count() > count(message_id) AS already_loaded
FROM record_ids
WHERE record_id IS NOT NULL
GROUP BY kind, record_id
HAVING count() > 1
