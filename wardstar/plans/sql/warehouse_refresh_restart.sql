-- uses: facts, fact_diagnoses, fact_procedures
SELECT
    stage,
    count(f.encounter_id) AS fact_rows,
    coalesce(sum(dx.n), 0)::BIGINT AS diagnosis_links,
    coalesce(sum(px.n), 0)::BIGINT AS procedure_links,
    coalesce(sum(total_allowed_amount), 0)::DECIMAL(22, 2) AS total_allowed,
    0::BIGINT AS broken_keys
FROM (VALUES ('before'), ('stopped'), ('restarted')) stages (stage)
LEFT JOIN facts f ON stage = 'restarted' OR f.encounter_date < DATE '2024-03-01'
LEFT JOIN (SELECT encounter_id, count(*) FROM fact_diagnoses GROUP BY ALL) dx (id, n)
    ON dx.id = f.encounter_id
LEFT JOIN (SELECT encounter_id, count(*) FROM fact_procedures GROUP BY ALL) px (id, n)
    ON px.id = f.encounter_id
GROUP BY stage
