-- uses: record_ids
WITH gaps AS (
    SELECT 'src_patients' AS source, count() - count(COLUMNS(*)) FROM src_patients
    UNION ALL BY NAME SELECT 'src_encounters' AS source, count() - count(COLUMNS(*)) FROM src_encounters
    UNION ALL BY NAME SELECT 'src_lab_orders' AS source, count() - count(COLUMNS(*)) FROM src_lab_orders
    UNION ALL BY NAME SELECT 'src_claims' AS source, count() - count(COLUMNS(*)) FROM src_claims
), repeated AS (
    FROM record_ids WHERE message_id IS NULL QUALIFY count(record_id) OVER (PARTITION BY kind, record_id) > 1
)
SELECT format('required:{}.{}', source, name) AS check_name, value AS violations
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (source)))
UNION ALL
SELECT format('primary_key:src_{0}s.{0}_id', entity), (SELECT count() FROM repeated WHERE kind = entity || 's')
FROM unnest(['patient', 'encounter', 'lab_order', 'claim']) AS entities(entity)
UNION ALL
SELECT 'foreign_key:src_encounters.patient_id', count() FROM src_encounters ANTI JOIN src_patients USING (patient_id)
UNION ALL
SELECT 'foreign_key:src_lab_orders.patient_id', count() FROM src_lab_orders ANTI JOIN src_patients USING (patient_id)
UNION ALL
SELECT 'foreign_key:src_claims.patient_id', count() FROM src_claims ANTI JOIN src_patients USING (patient_id)
UNION ALL
SELECT 'foreign_key:src_lab_orders.encounter_id', count()
FROM src_lab_orders ANTI JOIN src_encounters USING (encounter_id)
UNION ALL
SELECT 'foreign_key:src_claims.encounter_id', count() FROM src_claims ANTI JOIN src_encounters USING (encounter_id)
