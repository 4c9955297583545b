-- All that each fact says, with the ids of its linked codes.
-- uses: fact_encounters_load
SELECT
    f.* EXCLUDE (encounter_key),
    coalesce(dx.ids, []) AS diagnosis_ids,
    coalesce(px.ids, []) AS procedure_ids
FROM fact_encounters_load f
LEFT JOIN (
    SELECT encounter_id, list(diagnosis_id ORDER BY diagnosis_id) AS ids
    FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id) GROUP BY encounter_id
) dx USING (encounter_id)
LEFT JOIN (
    SELECT encounter_id, list(procedure_id ORDER BY procedure_id) AS ids
    FROM encounter_procedures JOIN procedure_codes USING (procedure_id) GROUP BY encounter_id
) px USING (encounter_id)
