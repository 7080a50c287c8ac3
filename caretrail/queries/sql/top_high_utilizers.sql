-- uses: high_utilizers
SELECT patient_id, risk_segment, total_encounters, emergency_visits, inpatient_stays, total_cost,
       readmitted_30d, high_utilizer_flag
FROM high_utilizers
ORDER BY total_cost DESC, total_encounters DESC, patient_id
LIMIT 25
