SELECT service_line, count() AS discharges, count() FILTER (wait <= 14) AS followed_up,
       (20000 * followed_up + discharges) // (2 * discharges) / 10000 AS followup_rate,
       avg(wait) FILTER (wait <= 14) AS mean_wait_days
FROM (
    SELECT service_line, greatest(admit_datetime, discharge_datetime) AS ended,
           (
               SELECT min(later.admit_datetime)::DATE
               FROM src_encounters later
               WHERE later.patient_id = stay.patient_id AND later.encounter_type = 'outpatient'
                 AND later.admit_datetime > ended
           ) - ended::DATE AS wait
    FROM src_encounters stay
    WHERE encounter_type = 'inpatient' AND discharge_disposition IN ('home', 'home_health')
)
WHERE ended::DATE + 14 <= (SELECT max(admit_datetime)::DATE FROM src_encounters)
GROUP BY service_line
