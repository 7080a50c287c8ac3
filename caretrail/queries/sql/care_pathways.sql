SELECT step_1, service_line AS step_2, step_3, count(DISTINCT patient_id) AS patients,
       patients / (SELECT count(DISTINCT patient_id) FROM src_encounters) AS support
FROM (
    SELECT patient_id, service_line,
           list(DISTINCT service_line) OVER (visits ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
           list(DISTINCT service_line) OVER (visits ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
    FROM src_encounters
    WINDOW visits AS (PARTITION BY patient_id ORDER BY admit_datetime, encounter_id)
), unnest(earlier) AS firsts(step_1), unnest(later) AS thirds(step_3)
GROUP BY step_1, step_2, step_3
HAVING 200 * patients >= (SELECT count(DISTINCT patient_id) FROM src_encounters)
