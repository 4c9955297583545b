-- uses: facts
SELECT
    monthname(claim_date) AS month_name, specialty_name,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS total_revenue
FROM facts
WHERE claim_date IS NOT NULL
GROUP BY year(claim_date), month_name, specialty_name
