-- uses: facts
SELECT
    strftime(d, '%Y-%m') AS month, specialty_name,
    sum(cash)::DECIMAL(22, 2) AS cash_revenue,
    sum(accrual)::DECIMAL(22, 2) AS accrual_revenue,
    (sum(cash) - sum(accrual))::DECIMAL(22, 2) AS difference
FROM (
    SELECT claim_date AS d, total_allowed_amount AS cash, 0 AS accrual, * FROM facts
    UNION ALL SELECT encounter_date, 0, total_allowed_amount, * FROM facts
)
WHERE claim_date IS NOT NULL
GROUP BY ALL
