-- uses: mart_patient_journey
SELECT risk_segment, sex,
       CASE WHEN age_years >= 65 THEN '65_plus' WHEN age_years >= 45 THEN '45_64' WHEN age_years >= 18 THEN '18_44'
            ELSE 'under_18' END AS age_band,
       count() AS patients, sum(total_encounters)::BIGINT AS encounters,
       sum(total_cost::DECIMAL(38, 2))::DOUBLE AS total_cost, sum(readmitted_30d)::BIGINT AS readmitted_patients,
       sum(high_utilizer_flag)::BIGINT AS high_utilizers, sum(mortality_flag)::BIGINT AS deaths
FROM mart_patient_journey
GROUP BY CUBE (risk_segment, sex, age_band)
HAVING count() > 0
