-- uses: patient_mismatch_check
WITH RECURSIVE links(patient_id, other_id) AS (
    SELECT record_patient_id, encounter_patient_id FROM patient_mismatch_check
    UNION SELECT encounter_patient_id, record_patient_id FROM patient_mismatch_check
), reached(patient_id, origin) AS (
    SELECT patient_id, patient_id FROM links GROUP BY ALL HAVING patient_id < min(other_id)
    UNION SELECT other_id, origin FROM reached JOIN links USING (patient_id) WHERE other_id > origin
)
SELECT patient_id, min(origin) AS group_id, count() OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count() FROM links WHERE links.patient_id = reached.patient_id) AS direct_links
FROM reached
GROUP BY patient_id
