-- uses: judged_encounters
SELECT encounter_id FROM src_encounters UNION SELECT encounter_id FROM judged_encounters WHERE reason IS NULL
