-- uses: facts, specialty_claims
WITH claims AS (
    SELECT
        month, strftime(f.claim_date, '%Y-%m') AS star_month, c.specialty_name,
        coalesce(allowed_amount, 0) AS amount
    FROM specialty_claims c LEFT JOIN facts f USING (encounter_id)
    WHERE claim_status = 'Paid'
), entries (month, specialty_name, source, star, lost) AS (
    SELECT month, specialty_name, amount, 0, if(star_month IS NULL, amount, 0) FROM claims
    UNION ALL SELECT star_month, specialty_name, 0, amount, 0 FROM claims
    WHERE star_month IS NOT NULL
)
SELECT
    month, specialty_name,
    sum(source)::DECIMAL(22, 2) AS source_revenue,
    sum(star)::DECIMAL(22, 2) AS star_revenue,
    sum(lost)::DECIMAL(22, 2) AS lost_amount,
    (sum(star) + sum(lost) - sum(source))::DECIMAL(22, 2) AS shifted_amount
FROM entries
GROUP BY ALL
