-- uses: checked_encounters
SELECT * EXCLUDE (sent_at, reason)
         REPLACE (admit_datetime::TIMESTAMP AS admit_datetime, discharge_datetime::TIMESTAMP AS discharge_datetime)
FROM (FROM src_encounters UNION ALL BY NAME FROM checked_encounters WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
