-- uses: fact_encounter, merged_patients, merged_encounters, merged_lab_orders, merged_claims
WITH candidate AS (
    WITH src_patients AS (FROM merged_patients), src_encounters AS (FROM merged_encounters),
         src_lab_orders AS (FROM merged_lab_orders), src_claims AS (FROM merged_claims)
    SELECT * EXCLUDE (check_no), bool_and(passed) OVER () AS published
    FROM (${quality_checks})
)
SELECT *,
       if(published, (SELECT count() FROM merged_encounters), (SELECT count() FROM fact_encounter))
           AS live_fact_rows
FROM candidate
