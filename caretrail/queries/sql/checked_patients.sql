SELECT DISTINCT *,
       CASE WHEN (patient_id || birth_date || sex || city || risk_segment || registered_date) IS NULL
            THEN 'null_value'
            WHEN list_bool_or([
                NOT regexp_full_match(day, '\d{4}-\d\d-\d\d') OR ifnull(year(TRY_CAST(day AS DATE)), 0) < 1
                FOR day IN [birth_date, registered_date]
            ]) THEN 'bad_value'
       END AS reason
FROM feed_patients
