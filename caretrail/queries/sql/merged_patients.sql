-- uses: checked_patients
SELECT patient_id, birth_date::DATE AS birth_date, sex, city, risk_segment,
       registered_date::DATE AS registered_date
FROM (FROM src_patients UNION ALL BY NAME FROM checked_patients WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
