-- uses: source_monthly_encounters, source_diagnosis_procedure_pairs
-- uses: source_readmission_rate, source_revenue
SELECT report, row_count, coalesce(total, 0)::DECIMAL(22, 2) AS total
FROM (
    SELECT 'source_revenue', count(*), sum(total_revenue) FROM source_revenue
    UNION ALL SELECT 'source_monthly_encounters', count(*), sum(total_encounters)::BIGINT
    FROM source_monthly_encounters
    UNION ALL SELECT 'source_readmission_rate', count(*), sum(readmissions)::BIGINT
    FROM source_readmission_rate
    UNION ALL SELECT
        'source_diagnosis_procedure_pairs', count(*), sum(number_of_visits_with_this_pair)::BIGINT
    FROM source_diagnosis_procedure_pairs
) reports (report, row_count, total)
