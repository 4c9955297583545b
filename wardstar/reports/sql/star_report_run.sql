-- uses: star_monthly_encounters, star_diagnosis_procedure_pairs
-- uses: star_readmission_rate, star_revenue
SELECT report, row_count, coalesce(total, 0)::DECIMAL(22, 2) AS total
FROM (
    SELECT 'star_revenue', count(*), sum(total_revenue) FROM star_revenue
    UNION ALL SELECT 'star_monthly_encounters', count(*), sum(total_encounters)::BIGINT
    FROM star_monthly_encounters
    UNION ALL SELECT 'star_readmission_rate', count(*), sum(readmissions)::BIGINT
    FROM star_readmission_rate
    UNION ALL SELECT 'star_diagnosis_procedure_pairs', count(*), sum(overlap_count)::BIGINT
    FROM star_diagnosis_procedure_pairs
) reports (report, row_count, total)
