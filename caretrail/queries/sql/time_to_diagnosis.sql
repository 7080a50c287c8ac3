SELECT patient_id, primary_diagnosis_code, first_visit::DATE AS first_visit_date,
       min(admit_datetime)::DATE AS diagnosis_date, (diagnosis_date - first_visit_date)::INTEGER AS days_to_diagnosis
FROM (
    SELECT *, min(admit_datetime) FILTER (encounter_type = 'outpatient') OVER (PARTITION BY patient_id) AS first_visit
    FROM src_encounters
)
WHERE admit_datetime >= first_visit
GROUP BY patient_id, primary_diagnosis_code, first_visit
