-- uses: dated_encounters
SELECT service_line AS from_service_line, to_service_line, count() AS transitions,
       count(DISTINCT patient_id) AS patients, count() / sum(count()) OVER (PARTITION BY service_line) AS share,
       avg(gap) AS mean_gap_days
FROM (
    SELECT *, lead(service_line) OVER visits AS to_service_line, lead(admit_date) OVER visits - discharge_date AS gap
    FROM dated_encounters
    WINDOW visits AS (PARTITION BY patient_id ORDER BY admit_datetime, encounter_id)
)
WHERE to_service_line IS NOT NULL
GROUP BY service_line, to_service_line
