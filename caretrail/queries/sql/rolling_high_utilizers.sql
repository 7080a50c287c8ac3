-- uses: billed_encounters
SELECT patient_id, min(admit_date) AS first_qualified_date, max(admit_date) AS last_qualified_date,
       arg_min(visits, admit_date) AS window_encounters, arg_min(cost::DOUBLE, admit_date) AS window_cost
FROM (
    SELECT patient_id, admit_date, count() OVER past_year AS visits, sum(amount) OVER past_year AS cost
    FROM billed_encounters
    WINDOW past_year AS (PARTITION BY patient_id ORDER BY admit_date RANGE INTERVAL 364 DAY PRECEDING)
)
WHERE visits >= 6 OR cost >= 45000
GROUP BY ALL
