-- uses: mart_patient_journey
FROM mart_patient_journey
