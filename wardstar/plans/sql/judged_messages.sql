-- Each distinct claim message with its verdict and typed values.
WITH judged AS (
    SELECT DISTINCT
        * REPLACE (is_deleted IS TRUE AS is_deleted),
        CASE
            WHEN billing_id IS NULL OR changed_at IS NULL THEN 'key'
            WHEN is_deleted THEN NULL
            WHEN NOT regexp_full_match(claim_amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                OR NOT regexp_full_match(allowed_amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                THEN 'amount'
            WHEN claim_date < '1000' OR length(claim_date) <> 10
                OR claim_date IS DISTINCT FROM try_cast(claim_date AS DATE)::VARCHAR THEN 'date'
            WHEN length(claim_status) > 50 THEN 'status'
        END AS reject_reason
    FROM claim_feed
)
SELECT
    message_id, billing_id, encounter_id, is_deleted,
    if(has_values, claim_amount, NULL)::DECIMAL(12, 2) AS claim_amount,
    if(has_values, allowed_amount, NULL)::DECIMAL(12, 2) AS allowed_amount,
    if(has_values, claim_date, NULL)::DATE AS claim_date,
    if(has_values, claim_status, NULL) AS claim_status,
    reject_reason, changed_at
FROM (SELECT *, reject_reason IS NULL AND NOT is_deleted AS has_values FROM judged)
