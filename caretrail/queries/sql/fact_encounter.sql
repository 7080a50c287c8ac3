-- uses: billed_encounters
SELECT encounter_id, patient_id, admit_date, discharge_date, encounter_type, service_line,
       primary_diagnosis_code, discharge_disposition, stay_hundredths / 100 AS length_of_stay_hours,
       amount::DOUBLE AS allowed_amount, denied_flag
FROM billed_encounters
