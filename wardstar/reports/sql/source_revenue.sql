-- uses: specialty_claims
SELECT month, specialty_name, sum(allowed_amount)::DECIMAL(22, 2) AS total_revenue
FROM specialty_claims
WHERE claim_status = 'Paid'
GROUP BY ALL
