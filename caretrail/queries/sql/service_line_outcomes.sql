-- uses: sequenced_facts
SELECT service_line, count() AS encounters, count(DISTINCT patient_id) AS patients, sum(amount)::DOUBLE AS total_cost,
       avg(stay_hundredths) / 100 AS mean_stay_hours, count() FILTER (discharge_disposition = 'death') AS deaths,
       count() FILTER (denied_flag = 1) AS denials, count() FILTER (readmitted_30d = 1) AS readmissions_30d
FROM sequenced_facts
GROUP BY ALL
