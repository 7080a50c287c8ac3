WITH marked AS (
    SELECT *, greatest(admit_datetime, discharge_datetime) AS ended,
           ifnull(admit_datetime > INTERVAL 24 HOUR + max(ended) OVER (
               PARTITION BY patient_id ORDER BY admit_datetime, encounter_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM src_encounters
    WHERE encounter_type IN ('emergency', 'inpatient')
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY patient_id ORDER BY admit_datetime, encounter_id) AS stay_no
    FROM marked
)
SELECT any_value(encounter_id) FILTER (opens) AS first_encounter_id, patient_id, min(admit_datetime) AS stay_start,
       max(ended) AS stay_end, count() AS encounters,
       count() FILTER (encounter_type = 'inpatient') AS inpatient_encounters
FROM numbered
GROUP BY patient_id, stay_no
