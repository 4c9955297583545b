SELECT
    billing_id,
    min(billing_id) OVER (
        PARTITION BY encounter_id, claim_amount, allowed_amount, claim_date, claim_status
    ) AS original_billing_id,
    encounter_id,
    if(claim_status = 'Paid', coalesce(allowed_amount, 0), 0)::DECIMAL(12, 2) AS excess_revenue
FROM billing
WHERE encounter_id IS NOT NULL
QUALIFY billing_id > original_billing_id
