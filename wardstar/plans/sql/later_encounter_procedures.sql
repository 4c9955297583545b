-- Each row's latest usable message, or else the row as it was.
SELECT
    encounter_procedure_id, encounter_id, procedure_id, procedure_date
FROM (
    SELECT * FROM encounter_feed
    WHERE table_name = 'encounter_procedures'
        AND encounter_procedure_id IS NOT NULL AND changed_at IS NOT NULL
    UNION ALL BY NAME SELECT * FROM encounter_procedures
)
QUALIFY is_deleted IS NOT TRUE AND row_number() OVER (
    PARTITION BY encounter_procedure_id ORDER BY changed_at DESC NULLS LAST, message_id DESC
) = 1
