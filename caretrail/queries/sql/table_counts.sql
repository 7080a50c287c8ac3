-- uses: dim_patient, dim_date, fact_encounter, fact_lab_order, mart_readmission_30d, mart_patient_journey
SELECT 'src_patients' AS table_name, count() AS row_count FROM src_patients
UNION ALL SELECT 'src_encounters', count() FROM src_encounters
UNION ALL SELECT 'src_lab_orders', count() FROM src_lab_orders
UNION ALL SELECT 'src_claims', count() FROM src_claims
UNION ALL SELECT 'dim_patient', count() FROM dim_patient
UNION ALL SELECT 'dim_date', count() FROM dim_date
UNION ALL SELECT 'fact_encounter', count() FROM fact_encounter
UNION ALL SELECT 'fact_lab_order', count() FROM fact_lab_order
UNION ALL SELECT 'mart_readmission_30d', count() FROM mart_readmission_30d
UNION ALL SELECT 'mart_patient_journey', count() FROM mart_patient_journey
