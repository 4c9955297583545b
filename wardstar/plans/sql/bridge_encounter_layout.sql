-- uses: facts, fact_diagnoses, fact_procedures
SELECT
    table_name, strftime(encounter_date, '%Y-%m') AS month, count(*) AS link_rows,
    count(DISTINCT encounter_id) AS encounter_count,
    count(DISTINCT (encounter_id, code_id)) AS distinct_links
FROM (
    SELECT 'bridge_encounter_diagnoses', encounter_id, diagnosis_id FROM fact_diagnoses
    UNION ALL SELECT 'bridge_encounter_procedures', encounter_id, procedure_id FROM fact_procedures
) links (table_name, encounter_id, code_id)
JOIN facts USING (encounter_id)
GROUP BY table_name, month
