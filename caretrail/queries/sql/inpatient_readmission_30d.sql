-- uses: dated_encounters
SELECT stay.encounter_id, stay.patient_id, stay.service_line, stay.discharge_date,
       first(later.encounter_id ORDER BY later.admit_datetime, later.encounter_id) AS readmission_encounter_id,
       min(later.admit_date - stay.discharge_date)::INTEGER AS days_to_readmission,
       (count(later.encounter_id) > 0)::INTEGER AS readmitted_30d
FROM dated_encounters stay
LEFT JOIN dated_encounters later
  ON later.patient_id = stay.patient_id AND later.encounter_type = 'inpatient'
 AND later.encounter_id <> stay.encounter_id
 AND later.admit_date BETWEEN stay.discharge_date + 1 AND stay.discharge_date + 30
WHERE stay.encounter_type = 'inpatient' AND stay.discharge_disposition NOT IN ('death', 'transfer')
GROUP BY ALL
