-- uses: sequenced_encounters
SELECT service_line, count() AS encounters, sum(readmitted)::BIGINT AS observed, fsum(stratum_rate) AS expected,
       observed / nullif(expected, 0) AS observed_to_expected
FROM (
    SELECT *, avg(readmitted) OVER (PARTITION BY risk_segment, encounter_type) AS stratum_rate
    FROM sequenced_encounters JOIN src_patients USING (patient_id)
)
GROUP BY service_line
