-- uses: facts, fact_diagnoses, fact_procedures
WITH loaded AS (
    SELECT
        *,
        CASE WHEN started_at > TIMESTAMP '2025-02-01' THEN 3
            WHEN started_at > TIMESTAMP '2025-01-01' THEN 2 ELSE 1 END AS load_run
    FROM facts
)
SELECT
    encounter_id,
    row_number() OVER (ORDER BY load_run, encounter_key) AS encounter_key,
    load_run, patient_id, total_allowed_amount,
    (FROM fact_diagnoses SELECT count(*) WHERE encounter_id = f.encounter_id) AS diagnosis_links,
    (FROM fact_procedures SELECT count(*) WHERE encounter_id = f.encounter_id) AS procedure_links
FROM loaded f
