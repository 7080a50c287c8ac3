-- uses: mart_patient_journey
FROM mart_patient_journey
WHERE total_encounters >= 6 OR total_cost >= 45000
ORDER BY total_cost DESC, total_encounters DESC, patient_id
