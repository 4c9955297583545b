SELECT
    billing_id, encounter_id, provider_id, claim_amount,
    (claim_date - encounter_date::DATE)::INTEGER AS days_to_claim
FROM billing JOIN encounters USING (encounter_id)
WHERE days_to_claim BETWEEN 0 AND 30
