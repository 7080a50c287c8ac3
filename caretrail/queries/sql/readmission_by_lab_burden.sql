-- uses: sequenced_encounters, fact_lab_order
SELECT encounter_type, ifnull(if(abnormal >= 3, '3+', abnormal::VARCHAR), 'no_labs') AS lab_burden,
       count() AS encounters, sum(readmitted)::BIGINT AS readmissions_30d,
       (20000 * readmissions_30d + encounters) // (2 * encounters) / 10000 AS readmission_rate
FROM sequenced_encounters
LEFT JOIN (SELECT encounter_id, sum(abnormal_flag) AS abnormal FROM fact_lab_order GROUP BY ALL) USING (encounter_id)
GROUP BY encounter_type, lab_burden
