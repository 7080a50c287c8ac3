-- uses: dim_patient, sequenced_facts, fact_lab_order
SELECT person.patient_id, age_years, sex, city, risk_segment,
       min(admit_date) AS first_encounter_date,
       max(discharge_date) AS last_encounter_date,
       count() AS total_encounters,
       count() FILTER (encounter_type = 'emergency') AS emergency_visits,
       count() FILTER (encounter_type = 'inpatient') AS inpatient_stays,
       count() FILTER (encounter_type = 'outpatient') AS outpatient_visits,
       sign(sum(stay_hundredths)) * ((abs(sum(stay_hundredths)) + 12) // 24) / 100 AS total_los_days,
       sum(amount)::DOUBLE AS total_cost,
       (SELECT count() FROM fact_lab_order WHERE patient_id = person.patient_id) AS total_lab_orders,
       (SELECT count() FROM fact_lab_order WHERE patient_id = person.patient_id AND abnormal_flag = 1)
           AS abnormal_lab_orders,
       bool_or(readmitted_30d = 1)::INTEGER AS readmitted_30d,
       count() FILTER (readmitted_30d = 1) AS readmission_events,
       bool_or(discharge_disposition = 'death')::INTEGER AS mortality_flag,
       (count() >= 6 OR sum(amount) >= 45000)::INTEGER AS high_utilizer_flag
FROM dim_patient person JOIN sequenced_facts USING (patient_id)
GROUP BY person.patient_id, age_years, sex, city, risk_segment
