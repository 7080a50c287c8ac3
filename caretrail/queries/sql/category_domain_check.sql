SELECT table_name, column_name, found_value, count() AS row_count,
       [value FOR value IN allowed
        IF lower(value) = lower(trim(found_value, ' ')) AND strlen(found_value) = length(found_value)
       ][1] AS suggested_value
FROM (
    SELECT 'src_patients', 'sex', sex, ['F', 'M'] FROM src_patients
    UNION ALL
    SELECT 'src_patients', 'risk_segment', risk_segment, ['low', 'moderate', 'high', 'complex'] FROM src_patients
    UNION ALL
    SELECT 'src_encounters', 'encounter_type', encounter_type, ['outpatient', 'emergency', 'inpatient']
    FROM src_encounters
    UNION ALL
    SELECT 'src_encounters', 'discharge_disposition', discharge_disposition,
           ['home', 'home_health', 'transfer', 'death']
    FROM src_encounters
    UNION ALL
    SELECT 'src_lab_orders', 'result_status', result_status, ['normal', 'high', 'low', 'critical']
    FROM src_lab_orders
) AS categories(table_name, column_name, found_value, allowed)
WHERE NOT list_contains(allowed, found_value)
GROUP BY table_name, column_name, found_value, allowed
