-- uses: paid_claims_rollup
WITH limits (item, size_limit) AS (
    VALUES
        ('patient_updates.first_name', 100), ('patient_updates.last_name', 100),
        ('patient_updates.gender', 1), ('patient_updates.mrn', 20), ('claim_feed.claim_status', 50),
        ('encounters.encounter_type', 50), ('provider_name', 200), ('total_allowed_amount', 10)
), texts (item, text) AS (
    SELECT 'patient_updates.first_name', first_name FROM patient_updates
    UNION ALL SELECT 'patient_updates.last_name', last_name FROM patient_updates
    UNION ALL SELECT 'patient_updates.gender', gender FROM patient_updates
    UNION ALL SELECT 'patient_updates.mrn', mrn FROM patient_updates
    UNION ALL SELECT 'claim_feed.claim_status', claim_status FROM claim_feed
    UNION ALL SELECT 'encounters.encounter_type', encounter_type FROM encounters
    UNION ALL SELECT 'provider_name', first_name || ' ' || last_name FROM providers
    UNION ALL SELECT 'total_allowed_amount', split_part(abs(total_allowed)::VARCHAR, '.', 1)
    FROM paid_claims_rollup WHERE encounter_id IS NOT NULL AND total_allowed IS NOT NULL
)
SELECT
    item, size_limit, count(text) AS checked_values, max(length(text))::INTEGER AS largest_size,
    count(*) FILTER (length(text) > size_limit) AS violations
FROM limits LEFT JOIN texts USING (item)
GROUP BY item, size_limit
