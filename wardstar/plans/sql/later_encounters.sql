-- Each row's latest usable message, or else the row as it was.
SELECT
    encounter_id, patient_id, provider_id, encounter_type, encounter_date, discharge_date,
    department_id
FROM (
    SELECT * FROM encounter_feed
    WHERE table_name = 'encounters'
        AND encounter_id IS NOT NULL AND changed_at IS NOT NULL
    UNION ALL BY NAME SELECT * FROM encounters
)
QUALIFY is_deleted IS NOT TRUE AND row_number() OVER (
    PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, message_id DESC
) = 1
