SELECT
    row_number() OVER (ORDER BY patient_id) AS patient_key,
    patient_id, first_name, last_name, date_of_birth AS dob,
    trunc((20250228 - strftime(date_of_birth, '%Y%m%d')::INTEGER) / 10000)::INTEGER AS current_age,
    gender, mrn
FROM patients
