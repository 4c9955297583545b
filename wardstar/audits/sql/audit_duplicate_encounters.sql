-- uses: paid_claims_rollup
SELECT
    encounter_id,
    min(encounter_id) OVER (
        PARTITION BY
            patient_id, provider_id, encounter_type, encounter_date, discharge_date, department_id
    ) AS original_encounter_id,
    patient_id,
    coalesce(total_allowed, 0)::DECIMAL(22, 2) AS revenue_on_copy
FROM encounters LEFT JOIN paid_claims_rollup USING (encounter_id)
WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
QUALIFY encounter_id > original_encounter_id
