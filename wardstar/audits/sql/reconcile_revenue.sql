-- uses: facts, specialty_claims
WITH totals AS (
    SELECT
        coalesce(sum(allowed_amount), 0) AS everything,
        coalesce(sum(allowed_amount) FILTER (f.claim_date IS NOT NULL), 0) AS reported,
        coalesce(sum(allowed_amount) FILTER (f.encounter_id IS NULL), 0) AS dropped
    FROM specialty_claims c LEFT JOIN facts f ON f.encounter_id = c.encounter_id
    WHERE claim_status = 'Paid'
)
SELECT
    everything::DECIMAL(22, 2) AS source_total,
    reported::DECIMAL(22, 2) AS star_total,
    (everything - reported)::DECIMAL(22, 2) AS difference,
    dropped::DECIMAL(22, 2) AS dropped_amount,
    (everything - reported - dropped)::DECIMAL(22, 2) AS undated_amount,
    everything = reported AS totals_match
FROM totals
