SELECT
    e.encounter_id, e.patient_id, coalesce(kind, 'none') AS version_source,
    last_name, date_of_birth, gender, mrn
FROM encounters e
LEFT JOIN (
    SELECT 'update' AS kind, * FROM patient_updates
    UNION ALL BY NAME SELECT 'registration' AS kind, * FROM patients
) v ON v.patient_id = e.patient_id AND (kind = 'registration' OR changed_at <= encounter_date)
QUALIFY row_number() OVER (
    PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
) = 1
