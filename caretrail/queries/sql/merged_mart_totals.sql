-- uses: merged_patients, merged_encounters, merged_lab_orders, merged_claims
WITH src_patients AS (FROM merged_patients), src_encounters AS (FROM merged_encounters),
     src_lab_orders AS (FROM merged_lab_orders), src_claims AS (FROM merged_claims)
SELECT table_name, row_count,
       CASE table_name
           WHEN 'fact_encounter' THEN (SELECT ifnull(sum(allowed_amount::DECIMAL(38, 2)), 0) FROM (${fact_encounter}))
           WHEN 'mart_patient_journey'
           THEN (SELECT ifnull(sum(total_cost::DECIMAL(38, 2)), 0) FROM (${mart_patient_journey}))
       END::DOUBLE AS total_amount,
       (SELECT bool_and(passed) FROM (${quality_checks})) AS passed
FROM (${table_counts})
