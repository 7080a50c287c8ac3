SELECT encounter_id, patient_id, 'negative_stay' AS issue
FROM src_encounters
WHERE discharge_datetime < admit_datetime
UNION ALL
SELECT encounter_id, patient_id, 'before_birth'
FROM src_encounters JOIN src_patients USING (patient_id)
WHERE admit_datetime::DATE < birth_date
UNION ALL
SELECT encounter_id, patient_id, 'after_death'
FROM src_encounters visit SEMI JOIN src_encounters other
  ON other.patient_id = visit.patient_id AND other.discharge_disposition = 'death'
 AND other.admit_datetime < visit.admit_datetime
UNION ALL
SELECT encounter_id, patient_id, 'overlap'
FROM src_encounters visit SEMI JOIN src_encounters other
  ON other.patient_id = visit.patient_id AND visit.admit_datetime < other.discharge_datetime
 AND (other.admit_datetime, other.encounter_id) < (visit.admit_datetime, visit.encounter_id)
UNION ALL
SELECT encounter_id, patient_id, 'double_entry'
FROM src_encounters
WHERE encounter_id NOT IN (
    SELECT original
    FROM (SELECT min(encounter_id) AS original, * EXCLUDE (encounter_id) FROM src_encounters GROUP BY ALL)
)
