-- uses: dated_encounters, dim_date
SELECT calendar_date, service_line, count() FILTER (admit_date = calendar_date) AS admissions,
       count() FILTER (discharge_date = calendar_date) AS discharges,
       count() FILTER (admit_date <= calendar_date AND calendar_date < discharge_date) AS census
FROM dim_date, dated_encounters
WHERE encounter_type = 'inpatient' AND discharge_datetime >= admit_datetime
GROUP BY ALL
