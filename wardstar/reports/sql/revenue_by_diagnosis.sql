-- uses: facts, fact_diagnoses
SELECT
    icd10_code, count(*) AS total_encounters,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS touched_revenue,
    sum(total_allowed_amount / codes) AS allocated_revenue
FROM (
    SELECT *, count(*) OVER (PARTITION BY encounter_id) AS codes
    FROM facts
    LEFT JOIN (
        SELECT DISTINCT encounter_id, icd10_code FROM fact_diagnoses WHERE icd10_code IS NOT NULL
    ) USING (encounter_id)
)
GROUP BY ALL
