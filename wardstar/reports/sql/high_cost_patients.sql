-- uses: facts
SELECT
    patient_id, row_number() OVER by_revenue AS revenue_rank, total_encounters, total_revenue,
    (sum(total_revenue) OVER by_revenue)::DECIMAL(22, 2) AS running_revenue
FROM (
    SELECT
        patient_id, count(*) AS total_encounters,
        sum(total_allowed_amount)::DECIMAL(22, 2) AS total_revenue
    FROM facts
    GROUP BY ALL
)
WINDOW by_revenue AS (ORDER BY total_revenue DESC, patient_id)
QUALIFY revenue_rank <= (count(*) OVER () + 99) // 100
