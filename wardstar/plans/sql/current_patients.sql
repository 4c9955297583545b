-- Each patient's latest usable update, or else their registration.
SELECT
    patient_id, first_name, last_name, date_of_birth, gender, mrn, changed_at AS last_changed_at,
    trunc((20250228 - strftime(date_of_birth, '%Y%m%d')::INTEGER) / 10000)::INTEGER AS current_age
FROM (
    SELECT * FROM patient_updates WHERE patient_id IS NOT NULL AND changed_at IS NOT NULL
    UNION ALL BY NAME SELECT * FROM patients
)
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
