-- uses: dated_encounters
SELECT d::DATE AS calendar_date, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
       strftime(d, '%W')::INTEGER AS week_of_year, strftime(d, '%Y-%m') AS year_month
FROM (
    SELECT unnest(generate_series(
        min(admit_date), greatest(min(admit_date), max(discharge_date)), INTERVAL 1 DAY
    )) AS d
    FROM dated_encounters
)
