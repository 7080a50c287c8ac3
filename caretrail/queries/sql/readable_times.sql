SELECT DISTINCT written
FROM (
    SELECT admit_datetime AS written FROM feed_encounters
    UNION ALL SELECT discharge_datetime FROM feed_encounters
    UNION ALL SELECT order_datetime FROM feed_lab_orders
)
WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
  AND written >= '0001'
  AND strftime(TRY_CAST(written AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = written[:19]
