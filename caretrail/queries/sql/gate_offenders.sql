-- uses: merged_patients, merged_encounters, merged_claims
SELECT 'fact_encounter_rows' AS check_name, encounter_id AS record_id, count() AS related_rows
FROM merged_encounters JOIN merged_claims USING (encounter_id)
GROUP BY encounter_id
HAVING count() > 1
UNION ALL
SELECT 'journey_rows', patient_id, 0 FROM merged_patients ANTI JOIN merged_encounters USING (patient_id)
