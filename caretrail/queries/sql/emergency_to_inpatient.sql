SELECT visit.encounter_id, visit.patient_id, visit.admit_datetime, visit.discharge_datetime,
       first(stay.encounter_id ORDER BY stay.admit_datetime, stay.encounter_id) AS inpatient_encounter_id,
       min(stay.admit_datetime) AS inpatient_admit_datetime,
       (count(stay.encounter_id) > 0)::INTEGER AS converted_flag
FROM src_encounters visit
LEFT JOIN src_encounters stay
  ON stay.patient_id = visit.patient_id AND stay.encounter_type = 'inpatient'
 AND stay.admit_datetime BETWEEN visit.admit_datetime AND visit.discharge_datetime + INTERVAL 24 HOUR
WHERE visit.encounter_type = 'emergency'
GROUP BY ALL
