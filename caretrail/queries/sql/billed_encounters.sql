-- uses: dated_encounters, priced_claims
SELECT dated_encounters.*,
       epoch_us(discharge_datetime) - epoch_us(admit_datetime) AS stay_micros,
       sign(stay_micros) * ((abs(stay_micros) + 18000000) // 36000000) AS stay_hundredths,
       ifnull(amount, 0) AS amount,
       ifnull(denied_flag, 0) AS denied_flag
FROM dated_encounters LEFT JOIN priced_claims USING (encounter_id)
