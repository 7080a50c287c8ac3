-- By way of text, the amount is rounded as it is written and not as it is stored.
SELECT *, allowed_amount::VARCHAR::DECIMAL(38, 2) AS amount
FROM src_claims
