-- uses: mart_patient_journey
FROM mart_patient_journey
WHERE readmission_events > 0
ORDER BY total_cost DESC, patient_id
LIMIT 20
