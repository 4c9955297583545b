-- Each row's latest usable message, or else the row as it was.
SELECT
    encounter_diagnosis_id, encounter_id, diagnosis_id, diagnosis_sequence
FROM (
    SELECT * FROM encounter_feed
    WHERE table_name = 'encounter_diagnoses'
        AND encounter_diagnosis_id IS NOT NULL AND changed_at IS NOT NULL
    UNION ALL BY NAME SELECT * FROM encounter_diagnoses
)
QUALIFY is_deleted IS NOT TRUE AND row_number() OVER (
    PARTITION BY encounter_diagnosis_id ORDER BY changed_at DESC NULLS LAST, message_id DESC
) = 1
