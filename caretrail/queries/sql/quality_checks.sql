-- uses: dim_patient, fact_encounter, mart_readmission_30d, mart_patient_journey
SELECT *, if(check_no <= 2, observed >= expected, observed = expected) AS passed
FROM (
    SELECT 1 AS check_no, 'patients_loaded' AS check_name, count() AS observed, 1 AS expected FROM src_patients
    UNION ALL SELECT 2, 'encounter_volume', count(), (SELECT count() FROM src_patients) FROM src_encounters
    UNION ALL SELECT 3, 'dim_patient_rows', count(), (SELECT count() FROM src_patients) FROM dim_patient
    UNION ALL SELECT 4, 'fact_encounter_rows', count(), (SELECT count() FROM src_encounters) FROM fact_encounter
    UNION ALL SELECT 5, 'journey_rows', count(), (SELECT count() FROM src_patients) FROM mart_patient_journey
    UNION ALL SELECT 6, 'readmission_flags', count() FILTER (readmitted_30d NOT BETWEEN 0 AND 1), 0
              FROM mart_readmission_30d
)
