-- uses: current_patients
SELECT
    row_number() OVER (ORDER BY p.patient_id IS NULL, c.patient_id) AS patient_key,
    c.patient_id, c.first_name, c.last_name, c.date_of_birth AS dob, c.current_age, c.gender, c.mrn,
    CASE
        WHEN p.patient_id IS NULL THEN 'inserted'
        WHEN (c.first_name, c.last_name, c.date_of_birth, c.gender, c.mrn) IS DISTINCT FROM
            (p.first_name, p.last_name, p.date_of_birth, p.gender, p.mrn) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM current_patients c LEFT JOIN patients p ON p.patient_id = c.patient_id
