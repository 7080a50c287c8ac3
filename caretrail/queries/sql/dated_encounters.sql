SELECT *, admit_datetime::DATE AS admit_date, discharge_datetime::DATE AS discharge_date
FROM src_encounters
