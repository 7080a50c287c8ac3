-- uses: dated_encounters, billed_encounters
WITH RECURSIVE openers AS (
    SELECT DISTINCT ON (patient_id, admit_date)
           encounter_id AS index_encounter_id, patient_id, admit_date AS start_date,
           greatest(admit_date, discharge_date) + 30 AS end_date
    FROM dated_encounters
    ORDER BY encounter_id
), episodes AS (
    (SELECT DISTINCT ON (patient_id) * FROM openers ORDER BY start_date)
    UNION ALL
    (SELECT DISTINCT ON (openers.patient_id) openers.*
     FROM episodes JOIN openers ON openers.patient_id = episodes.patient_id AND openers.start_date > episodes.end_date
     ORDER BY openers.start_date)
)
SELECT episodes.*, count(DISTINCT encounter_id) AS encounters, sum(amount)::DOUBLE AS total_cost
FROM episodes
JOIN billed_encounters visit ON visit.patient_id = episodes.patient_id AND admit_date BETWEEN start_date AND end_date
GROUP BY ALL
