-- uses: priced_claims
SELECT service_line, encounter_type, count() AS encounters, count() - count(cost) AS unbilled_encounters,
       ifnull(sum(cost), 0)::DOUBLE AS billed_cost, (count() - count(cost)) * avg(cost) AS missing_cost
FROM src_encounters
LEFT JOIN (SELECT encounter_id, sum(amount) AS cost FROM priced_claims GROUP BY ALL) USING (encounter_id)
GROUP BY ALL
