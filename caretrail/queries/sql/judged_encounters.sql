-- uses: checked_encounters, known_patients
SELECT * REPLACE (
    ifnull(reason, CASE WHEN patient_id NOT IN (FROM known_patients) THEN 'unknown_patient' END) AS reason
)
FROM checked_encounters
