SELECT DISTINCT *,
       CASE WHEN (claim_id || encounter_id || patient_id || payer || allowed_amount || denied_flag) IS NULL
                 OR isnan(allowed_amount)
            THEN 'null_value'
            WHEN isinf(allowed_amount) THEN 'bad_value'
       END AS reason
FROM feed_claims
