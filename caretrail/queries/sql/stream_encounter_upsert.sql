-- uses: live_encounters
SELECT * EXCLUDE (message_id) FROM live_encounters
