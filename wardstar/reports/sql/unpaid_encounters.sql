-- uses: facts
SELECT
    encounter_id,
    CASE
        WHEN count(billing_id) = 0 THEN 'unbilled'
        WHEN bool_or(claim_status = 'Paid') THEN 'paid_undated'
        WHEN bool_or(claim_status = 'Pending') THEN 'pending'
        WHEN bool_or(claim_status = 'Denied') THEN 'denied'
        ELSE 'other'
    END AS billing_state,
    (DATE '2025-02-28' - encounter_date)::INTEGER AS days_open,
    sum(if(claim_status = 'Pending', coalesce(claim_amount, 0), 0))::DECIMAL(22, 2) pending_amount
FROM facts LEFT JOIN billing USING (encounter_id)
WHERE facts.claim_date IS NULL
GROUP BY encounter_id, encounter_date
