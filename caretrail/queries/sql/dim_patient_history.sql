-- uses: checked_patients
WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM src_patients
    UNION ALL
    SELECT patient_id, birth_date::DATE, sex, city, risk_segment, registered_date::DATE, sent_at
    FROM checked_patients
    WHERE reason IS NULL
    QUALIFY message_id = max(message_id) OVER (PARTITION BY patient_id, sent_at)
), versions AS (
    SELECT *, (birth_date, sex, city, risk_segment, registered_date) AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
)
SELECT patient_id, (row_number() OVER sent)::INTEGER AS version_no, birth_date, sex, city, risk_segment,
       registered_date, valid_from, lead(valid_from) OVER sent AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW sent AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
