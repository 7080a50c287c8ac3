-- uses: dim_patient, dim_date, fact_encounter, fact_lab_order, mart_readmission_30d, mart_patient_journey
SELECT 'src_patients' AS table_name, to_json(t)::TEXT AS content FROM src_patients t
UNION ALL SELECT 'src_encounters', to_json(t)::TEXT FROM src_encounters t
UNION ALL SELECT 'src_lab_orders', to_json(t)::TEXT FROM src_lab_orders t
UNION ALL SELECT 'src_claims', to_json(t)::TEXT FROM src_claims t
UNION ALL SELECT 'dim_patient', to_json(t)::TEXT FROM dim_patient t
UNION ALL SELECT 'dim_date', to_json(t)::TEXT FROM dim_date t
UNION ALL SELECT 'fact_encounter', to_json(t)::TEXT FROM fact_encounter t
UNION ALL SELECT 'fact_lab_order', to_json(t)::TEXT FROM fact_lab_order t
UNION ALL SELECT 'mart_readmission_30d', to_json(t)::TEXT FROM mart_readmission_30d t
UNION ALL SELECT 'mart_patient_journey', to_json(t)::TEXT FROM mart_patient_journey t
