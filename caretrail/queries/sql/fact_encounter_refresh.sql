-- uses: merged_encounters, merged_claims
WITH src_encounters AS (FROM merged_encounters), src_claims AS (FROM merged_claims)
FROM (${fact_encounter})
