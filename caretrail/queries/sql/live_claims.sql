-- uses: checked_claims
SELECT claim_id, encounter_id, message_id, allowed_amount::VARCHAR::DECIMAL(38, 2) AS amount
FROM (FROM src_claims UNION ALL BY NAME FROM checked_claims WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
