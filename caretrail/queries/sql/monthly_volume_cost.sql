-- uses: billed_encounters, dim_date
SELECT strftime(admit_date, '%Y-%m') AS year_month, service_line, count() AS encounters,
       sum(amount)::DOUBLE AS allowed_amount
FROM billed_encounters
WHERE admit_date IN (SELECT calendar_date FROM dim_date)
GROUP BY ALL
