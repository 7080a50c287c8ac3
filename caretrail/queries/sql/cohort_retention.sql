SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, admit_datetime)::INTEGER AS months_since,
       any_value(cohort_size) AS cohort_patients, count(DISTINCT patient_id) AS active_patients,
       count() AS encounters, active_patients / cohort_patients AS retention
FROM (
    SELECT *, count(DISTINCT patient_id) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT *, date_trunc('month', min(admit_datetime) OVER (PARTITION BY patient_id)) AS cohort
        FROM src_encounters
    )
)
GROUP BY cohort_month, months_since
