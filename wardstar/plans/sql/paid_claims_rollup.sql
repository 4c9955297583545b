SELECT
    encounter_id, max(claim_date) AS claim_date,
    sum(claim_amount)::DECIMAL(22, 2) AS total_claim,
    sum(allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM billing
WHERE claim_status = 'Paid'
GROUP BY ALL
