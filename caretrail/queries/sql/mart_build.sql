-- uses: table_counts, quality_checks
SELECT *,
       (SELECT bool_and(passed) FROM quality_checks)
       AND NOT EXISTS (FROM src_encounters ANTI JOIN src_patients USING (patient_id))
       AND NOT EXISTS (FROM src_lab_orders ANTI JOIN src_patients USING (patient_id))
       AND NOT EXISTS (FROM src_lab_orders ANTI JOIN src_encounters USING (encounter_id))
       AND NOT EXISTS (FROM src_claims ANTI JOIN src_patients USING (patient_id))
       AND NOT EXISTS (FROM src_claims ANTI JOIN src_encounters USING (encounter_id)) AS published
FROM table_counts
