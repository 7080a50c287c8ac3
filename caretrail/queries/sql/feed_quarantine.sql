-- uses: judged_messages
SELECT 'feed_' || kind AS table_name, message_id, record_id, reason
FROM judged_messages
WHERE reason IS NOT NULL
