-- uses: billed_encounters, live_encounters, live_claims
SELECT patient_id, ifnull(loaded.visits, 0) AS previous_encounters, ifnull(loaded.cost, 0)::DOUBLE AS previous_cost,
       live.visits AS total_encounters, live.cost::DOUBLE AS total_cost
FROM (
    SELECT patient_id, count(DISTINCT encounter_id) AS visits, ifnull(sum(amount), 0) AS cost
    FROM live_encounters LEFT JOIN live_claims USING (encounter_id)
    GROUP BY ALL
) live
LEFT JOIN (
    SELECT patient_id, count(DISTINCT encounter_id) AS visits, sum(amount) AS cost FROM billed_encounters GROUP BY ALL
) loaded USING (patient_id)
WHERE (total_encounters >= 6 OR total_cost >= 45000) AND previous_encounters < 6 AND previous_cost < 45000
