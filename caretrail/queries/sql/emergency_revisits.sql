SELECT strftime(admit_datetime, '%Y-%m') AS year_month, count() AS visits, count() FILTER (came_back) AS revisits,
       (20000 * revisits + visits) // (2 * visits) / 10000 AS revisit_rate
FROM (
    SELECT admit_datetime, greatest(admit_datetime, discharge_datetime) AS ended,
           EXISTS (
               FROM src_encounters later
               WHERE later.patient_id = visit.patient_id AND later.encounter_type = 'emergency'
                 AND later.admit_datetime > ended AND later.admit_datetime <= ended + INTERVAL 72 HOUR
           ) AS came_back
    FROM src_encounters visit
    WHERE encounter_type = 'emergency' AND discharge_disposition IN ('home', 'home_health')
)
WHERE ended + INTERVAL 72 HOUR <= (SELECT max(admit_datetime) FROM src_encounters)
GROUP BY year_month
