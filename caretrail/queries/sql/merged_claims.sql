-- uses: judged_claims
SELECT * EXCLUDE (message_id, sent_at, reason)
FROM (FROM src_claims UNION ALL BY NAME FROM judged_claims WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) = 1
