-- uses: billed_encounters
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS visit_no
    FROM billed_encounters
)
SELECT visit.*, later.encounter_id AS next_encounter_id, later.admit_date AS next_admit_date,
       ifnull(later.admit_date - visit.discharge_date BETWEEN 1 AND 30, false)::INTEGER AS readmitted_30d
FROM numbered visit
LEFT JOIN numbered later ON later.patient_id = visit.patient_id AND later.visit_no = visit.visit_no + 1
