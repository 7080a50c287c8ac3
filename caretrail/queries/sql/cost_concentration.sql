-- uses: mart_patient_journey
SELECT top_percent, count() AS patients, sum(high_utilizer_flag)::BIGINT AS high_utilizers,
       min(cost)::DOUBLE AS lowest_cost, sum(cost)::DOUBLE AS total_cost,
       (sum(sum(cost)) OVER (ORDER BY top_percent))::DOUBLE / nullif(sum(sum(cost)) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (
    SELECT high_utilizer_flag, total_cost::DECIMAL(38, 2) AS cost,
           ceil(100 * row_number() OVER (ORDER BY total_cost DESC, patient_id) / count() OVER ())::INTEGER
               AS top_percent
    FROM mart_patient_journey
)
GROUP BY top_percent
