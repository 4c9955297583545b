-- uses: specialty_claims
SELECT
    *,
    (2000000 * denied_claims + paid_claims + denied_claims)
        // nullif(2 * (paid_claims + denied_claims), 0) / 10000 AS denial_rate
FROM (
    SELECT
        month, specialty_name,
        count(*) FILTER (claim_status = 'Paid') AS paid_claims,
        count(*) FILTER (claim_status = 'Pending') AS pending_claims,
        count(*) FILTER (claim_status = 'Denied') AS denied_claims,
        count(*) FILTER (claim_status IN ('Paid', 'Pending', 'Denied') IS NOT TRUE) AS other_claims,
        sum(if(claim_status = 'Denied', coalesce(claim_amount, 0), 0))::DECIMAL(22, 2) denied_amount
    FROM specialty_claims
    GROUP BY ALL
)
