-- uses: judged_messages
WITH winners AS (
    SELECT * FROM judged_messages WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY billing_id ORDER BY changed_at DESC, message_id DESC
    ) = 1
)
SELECT *, 'kept' AS origin FROM billing WHERE billing_id NOT IN (SELECT billing_id FROM winners)
UNION ALL
SELECT
    billing_id, encounter_id, claim_amount, allowed_amount, claim_date, claim_status,
    if(billing_id IN (SELECT billing_id FROM billing), 'replaced', 'inserted')
FROM winners
WHERE NOT is_deleted
