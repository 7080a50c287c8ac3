WITH diagnosed AS (
    SELECT patient_id, code, count() OVER (PARTITION BY code) AS patients
    FROM (SELECT DISTINCT patient_id, primary_diagnosis_code AS code FROM src_encounters)
)
SELECT a.code AS code_a, b.code AS code_b, a.patients AS patients_a, b.patients AS patients_b,
       count() AS patients_both,
       count() * (SELECT count(DISTINCT patient_id) FROM src_encounters) / (a.patients * b.patients) AS lift
FROM diagnosed a JOIN diagnosed b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.patients, b.patients
HAVING count() >= 5
