-- uses: facts, claim_feed_merge
WITH compared AS (
    SELECT
        f.encounter_id,
        total_claim_amount AS old_claim_amount,
        coalesce(sum(claim_amount), 0)::DECIMAL(12, 2) AS new_claim_amount,
        total_allowed_amount AS old_allowed_amount,
        coalesce(sum(allowed_amount), 0)::DECIMAL(12, 2) AS new_allowed_amount,
        f.claim_date AS old_claim_date,
        max(c.claim_date) AS new_claim_date
    FROM facts f
    LEFT JOIN claim_feed_merge c ON c.encounter_id = f.encounter_id AND claim_status = 'Paid'
    GROUP BY ALL
)
SELECT * FROM compared
WHERE old_claim_amount <> new_claim_amount OR old_allowed_amount <> new_allowed_amount
    OR old_claim_date IS DISTINCT FROM new_claim_date
