SELECT patient_id, birth_date, trunc((DATE '2026-01-01' - birth_date) / 365.25)::INTEGER AS age_years,
       sex, city, risk_segment, registered_date
FROM src_patients
