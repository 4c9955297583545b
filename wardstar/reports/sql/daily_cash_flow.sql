WITH daily AS (
    SELECT claim_date AS d, count(*) AS claims, sum(allowed_amount) AS amount
    FROM billing WHERE claim_status = 'Paid' GROUP BY ALL
), days (cash_date) AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE FROM daily
)
SELECT
    cash_date,
    coalesce(sum(claims) FILTER (d = cash_date), 0)::BIGINT AS paid_claims,
    coalesce(sum(amount) FILTER (d = cash_date), 0)::DECIMAL(22, 2) AS revenue,
    coalesce(sum(amount) FILTER (d > cash_date - 7), 0)::DECIMAL(22, 2) AS revenue_7_days,
    coalesce(sum(amount) FILTER (year(d) = year(cash_date)), 0)::DECIMAL(22, 2) revenue_year_to_date
FROM days JOIN daily ON d <= cash_date
GROUP BY cash_date
