-- uses: readable_times
SELECT DISTINCT *,
       CASE WHEN (encounter_id || patient_id || encounter_type || service_line || admit_datetime
                  || discharge_datetime || primary_diagnosis_code || discharge_disposition) IS NULL
            THEN 'null_value'
            WHEN admit_datetime NOT IN (FROM readable_times) OR discharge_datetime NOT IN (FROM readable_times)
            THEN 'bad_value'
       END AS reason
FROM feed_encounters
