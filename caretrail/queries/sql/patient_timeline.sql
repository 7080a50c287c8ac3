SELECT patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY event_time, type_no, event_id) AS event_no,
       event_time, event_type, event_id, encounter_id, detail
FROM (
    SELECT patient_id, admit_datetime, 1, 'admit', encounter_id, encounter_id, encounter_type FROM src_encounters
    UNION ALL
    SELECT patient_id, order_datetime, 2, 'lab', lab_order_id, encounter_id, lab_test FROM src_lab_orders
    UNION ALL
    SELECT patient_id, discharge_datetime, 3, 'discharge', encounter_id, encounter_id, discharge_disposition
    FROM src_encounters
) AS events(patient_id, event_time, type_no, event_type, event_id, encounter_id, detail)
