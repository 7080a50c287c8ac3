-- uses: checked_claims, known_patients, known_encounters
SELECT * REPLACE (
    ifnull(reason, CASE WHEN patient_id NOT IN (FROM known_patients) THEN 'unknown_patient'
                        WHEN encounter_id NOT IN (FROM known_encounters) THEN 'unknown_encounter' END) AS reason
)
FROM checked_claims
