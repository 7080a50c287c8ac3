-- uses: checked_patients
SELECT patient_id FROM src_patients UNION SELECT patient_id FROM checked_patients WHERE reason IS NULL
