-- uses: mart_patient_journey, merged_patients, merged_encounters, merged_lab_orders, merged_claims
WITH refreshed AS (
    WITH src_patients AS (FROM merged_patients), src_encounters AS (FROM merged_encounters),
         src_lab_orders AS (FROM merged_lab_orders), src_claims AS (FROM merged_claims)
    FROM (${mart_patient_journey})
)
SELECT refreshed.*,
       CASE WHEN stored.patient_id IS NULL THEN 'inserted' WHEN stored = refreshed THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM refreshed LEFT JOIN mart_patient_journey stored ON stored.patient_id = refreshed.patient_id
