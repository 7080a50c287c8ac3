-- uses: sequenced_facts
SELECT encounter_id, patient_id, encounter_type, service_line, admit_date, discharge_date,
       next_encounter_id, next_admit_date, readmitted_30d
FROM sequenced_facts
