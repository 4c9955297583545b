-- uses: specialty_claims
WITH pending AS (
    SELECT
        specialty_name,
        CASE WHEN claim_date <= DATE '2025-02-28'
            THEN least((DATE '2025-02-28' - claim_date) // 30 * 30, 120)::INTEGER END AS age_band,
        count(*) AS pending_claims,
        coalesce(sum(claim_amount), 0)::DECIMAL(22, 2) AS pending_amount
    FROM specialty_claims
    WHERE claim_status = 'Pending'
    GROUP BY ALL
), decided (name, collected, asked) AS (
    SELECT specialty_name, sum(allowed_amount) FILTER (claim_status = 'Paid'), sum(claim_amount)
    FROM specialty_claims
    WHERE claim_status IN ('Paid', 'Denied')
    GROUP BY ALL
)
SELECT pending.*, coalesce(collected, 0) / asked * pending_amount AS expected_revenue
FROM pending LEFT JOIN decided ON name IS NOT DISTINCT FROM specialty_name AND asked > 0
