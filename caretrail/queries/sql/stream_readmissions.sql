-- uses: live_encounters
SELECT encounter_id, patient_id, service_line, discharge_datetime::DATE AS discharge_date,
       lead(encounter_id) OVER visits AS next_encounter_id,
       (lead(admit_datetime::DATE) OVER visits - discharge_date)::INTEGER AS gap_days
FROM live_encounters
WINDOW visits AS (PARTITION BY patient_id ORDER BY admit_datetime::DATE, encounter_id)
QUALIFY gap_days BETWEEN 1 AND 30 AND coalesce(message_id, lead(message_id) OVER visits) IS NOT NULL
