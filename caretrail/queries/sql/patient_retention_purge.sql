-- uses: table_counts, mart_rows
WITH expired AS (
    SELECT patient_id FROM src_patients WHERE registered_date < '2024-07-01'
    EXCEPT SELECT patient_id FROM src_encounters WHERE greatest(admit_datetime, discharge_datetime) >= '2024-07-01'
),
erased AS (SELECT encounter_id FROM src_encounters SEMI JOIN expired USING (patient_id)),
patients AS (FROM src_patients ANTI JOIN expired USING (patient_id)),
encounters AS (FROM src_encounters ANTI JOIN expired USING (patient_id)),
lab_orders AS (FROM src_lab_orders ANTI JOIN expired USING (patient_id) ANTI JOIN erased USING (encounter_id)),
claims AS (FROM src_claims ANTI JOIN expired USING (patient_id) ANTI JOIN erased USING (encounter_id)),
remaining AS (
    WITH src_patients AS (FROM patients), src_encounters AS (FROM encounters),
         src_lab_orders AS (FROM lab_orders), src_claims AS (FROM claims)
    FROM (${mart_rows})
),
changed AS (FROM remaining ANTI JOIN mart_rows USING (table_name, content))
SELECT table_name, row_count AS rows_before,
       (SELECT count() FROM remaining WHERE table_name = table_counts.table_name) AS rows_after,
       (SELECT count() FROM changed WHERE table_name = table_counts.table_name) AS rows_changed
FROM table_counts
