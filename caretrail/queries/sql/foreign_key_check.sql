-- uses: record_ids
WITH children AS (
    SELECT 'src_encounters' AS table_name, patient_id, NULL AS encounter_id FROM src_encounters
    UNION ALL SELECT 'src_encounters', patient_id, NULL FROM feed_encounters
    UNION ALL SELECT 'src_lab_orders', patient_id, encounter_id FROM src_lab_orders
    UNION ALL SELECT 'src_lab_orders', patient_id, encounter_id FROM feed_lab_orders
    UNION ALL SELECT 'src_claims', patient_id, encounter_id FROM src_claims
    UNION ALL SELECT 'src_claims', patient_id, encounter_id FROM feed_claims
), pointers AS (
    SELECT table_name, column_name, parent, if(parent = 'patients', patient_id, encounter_id) AS target,
           NOT EXISTS (FROM record_ids WHERE kind = parent AND record_id = target) AS is_orphan
    FROM (VALUES ('src_encounters', 'patient_id', 'patients'),
                 ('src_lab_orders', 'patient_id', 'patients'), ('src_lab_orders', 'encounter_id', 'encounters'),
                 ('src_claims', 'patient_id', 'patients'), ('src_claims', 'encounter_id', 'encounters')
         ) AS foreign_keys(table_name, column_name, parent)
    LEFT JOIN children USING (table_name)
)
SELECT table_name, column_name, 'src_' || parent AS parent_table, count(target) AS checked_rows,
       count(target) FILTER (is_orphan) AS orphan_rows, count(DISTINCT target) FILTER (is_orphan) AS orphan_keys,
       orphan_rows = 0 AS passed
FROM pointers
GROUP BY table_name, column_name, parent
