-- uses: dim_patient, dim_date, fact_encounter, fact_lab_order, mart_readmission_30d, mart_patient_journey
SELECT 'src_patients' AS table_name, string_agg(column_name) AS column_names FROM (DESCRIBE FROM src_patients)
UNION ALL SELECT 'src_encounters', string_agg(column_name) FROM (DESCRIBE FROM src_encounters)
UNION ALL SELECT 'src_lab_orders', string_agg(column_name) FROM (DESCRIBE FROM src_lab_orders)
UNION ALL SELECT 'src_claims', string_agg(column_name) FROM (DESCRIBE FROM src_claims)
UNION ALL SELECT 'dim_patient', string_agg(column_name) FROM (DESCRIBE FROM dim_patient)
UNION ALL SELECT 'dim_date', string_agg(column_name) FROM (DESCRIBE FROM dim_date)
UNION ALL SELECT 'fact_encounter', string_agg(column_name) FROM (DESCRIBE FROM fact_encounter)
UNION ALL SELECT 'fact_lab_order', string_agg(column_name) FROM (DESCRIBE FROM fact_lab_order)
UNION ALL SELECT 'mart_readmission_30d', string_agg(column_name) FROM (DESCRIBE FROM mart_readmission_30d)
UNION ALL SELECT 'mart_patient_journey', string_agg(column_name) FROM (DESCRIBE FROM mart_patient_journey)
