-- uses: dated_encounters
SELECT *,
       lead(admit_date) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) - discharge_date AS gap,
       ifnull(gap BETWEEN 1 AND 30, false)::INTEGER AS readmitted
FROM dated_encounters
