-- uses: priced_claims
SELECT payer, service_line, count() AS claims, count() FILTER (denied_flag = 1) AS denied_claims,
       (20000 * denied_claims + claims) // (2 * claims) / 10000 AS denial_rate,
       sum(amount)::DOUBLE AS allowed_amount, sum(if(denied_flag = 1, amount, 0))::DOUBLE AS denied_amount
FROM priced_claims JOIN src_encounters USING (encounter_id)
GROUP BY payer, service_line
