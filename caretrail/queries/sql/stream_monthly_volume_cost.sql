-- uses: live_encounters, live_claims
SELECT strftime(admit_datetime, '%Y-%m') AS year_month, service_line, count(DISTINCT encounter_id) AS encounters,
       count(DISTINCT encounter_id) FILTER (claim_id IS NOT NULL) AS billed_encounters,
       ifnull(sum(amount), 0)::DOUBLE AS allowed_amount
FROM (FROM live_encounters WHERE message_id IS NOT NULL)
LEFT JOIN (FROM live_claims WHERE message_id IS NOT NULL) USING (encounter_id)
GROUP BY ALL
