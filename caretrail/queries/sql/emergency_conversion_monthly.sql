-- uses: emergency_to_inpatient
SELECT strftime(admit_datetime, '%Y-%m') AS year_month, risk_segment, count() AS emergency_visits,
       count(inpatient_encounter_id) AS converted_visits,
       (20000 * converted_visits + emergency_visits) // (2 * emergency_visits) / 10000 AS conversion_rate
FROM emergency_to_inpatient JOIN src_patients USING (patient_id)
GROUP BY year_month, risk_segment
