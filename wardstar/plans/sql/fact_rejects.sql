-- uses: facts, paid_claims_rollup
SELECT
    e.encounter_id,
    CASE
        WHEN patients.patient_id IS NULL THEN 'patient'
        WHEN p.provider_id IS NULL THEN 'provider'
        WHEN s.specialty_id IS NULL THEN 'provider_specialty'
        WHEN home.department_id IS NULL THEN 'provider_department'
        WHEN ward.department_id IS NULL THEN 'department'
        ELSE 'encounter_type'
    END AS reason,
    (FROM encounter_diagnoses SELECT count(*) WHERE encounter_id = e.encounter_id) lost_diagnoses,
    (FROM encounter_procedures SELECT count(*) WHERE encounter_id = e.encounter_id) lost_procedures,
    coalesce(paid.total_allowed, 0)::DECIMAL(22, 2) AS lost_revenue
FROM encounters e
LEFT JOIN patients ON patients.patient_id = e.patient_id
LEFT JOIN providers p ON p.provider_id = e.provider_id
LEFT JOIN specialties s ON s.specialty_id = p.specialty_id
LEFT JOIN departments home ON home.department_id = p.department_id
LEFT JOIN departments ward ON ward.department_id = e.department_id
LEFT JOIN paid_claims_rollup paid ON paid.encounter_id = e.encounter_id
WHERE e.encounter_id NOT IN (SELECT encounter_id FROM facts)
