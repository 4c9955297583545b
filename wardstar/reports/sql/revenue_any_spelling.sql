WITH spellings AS (
    SELECT
        encounter_type,
        first_value(encounter_type) OVER (
            PARTITION BY lower(strip_accents(encounter_type)) ORDER BY count(*) DESC, encounter_type
        ) AS shown
    FROM encounters
    GROUP BY encounter_type
)
SELECT
    strftime(claim_date, '%Y-%m') AS month, shown AS encounter_type,
    count(*) AS paid_claims, sum(allowed_amount)::DECIMAL(22, 2) AS total_revenue
FROM billing JOIN encounters USING (encounter_id) LEFT JOIN spellings USING (encounter_type)
WHERE lower(strip_accents(claim_status)) = 'paid'
GROUP BY ALL
