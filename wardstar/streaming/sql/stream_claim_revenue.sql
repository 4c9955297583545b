-- uses: claim_feed_merge
SELECT
    strftime(claim_date, '%Y-%m') AS month, count(*) AS paid_claims,
    coalesce(sum(allowed_amount), 0)::DECIMAL(22, 2) AS total_revenue
FROM claim_feed_merge
WHERE claim_status = 'Paid'
GROUP BY ALL
