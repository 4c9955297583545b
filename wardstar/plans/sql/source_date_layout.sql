-- uses: accepted_rows
SELECT
    table_name, strftime(day, '%Y-%m') AS month, count(*) AS row_count,
    min(day) AS first_date, max(day) AS last_date
FROM (
    SELECT 'encounters', encounter_id, encounter_date::DATE FROM encounters
    UNION ALL SELECT 'billing', billing_id, claim_date FROM billing
) dated (table_name, row_id, day)
JOIN accepted_rows USING (table_name, row_id)
GROUP BY table_name, month
