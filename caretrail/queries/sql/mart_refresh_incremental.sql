-- uses: merged_patients, merged_encounters, merged_lab_orders, merged_claims
WITH src_patients AS (FROM merged_patients), src_encounters AS (FROM merged_encounters),
     src_lab_orders AS (FROM merged_lab_orders), src_claims AS (FROM merged_claims)
FROM (${table_counts})
