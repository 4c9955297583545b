WITH parents (column_name, id) AS (
    SELECT 'specialty_id', specialty_id FROM specialties
    UNION ALL SELECT 'department_id', department_id FROM departments
    UNION ALL SELECT 'diagnosis_id', diagnosis_id FROM diagnosis_codes
    UNION ALL SELECT 'procedure_id', procedure_id FROM procedure_codes
    UNION ALL SELECT 'patient_id', patient_id FROM patients
    UNION ALL SELECT 'provider_id', provider_id FROM providers
    UNION ALL SELECT 'encounter_id', encounter_id FROM encounters
), children (child_table, child_id, column_name, id) AS (
    SELECT 'providers', provider_id, 'specialty_id', specialty_id FROM providers
    UNION ALL SELECT 'providers', provider_id, 'department_id', department_id FROM providers
    UNION ALL SELECT 'encounters', encounter_id, 'patient_id', patient_id FROM encounters
    UNION ALL SELECT 'encounters', encounter_id, 'provider_id', provider_id FROM encounters
    UNION ALL SELECT 'encounters', encounter_id, 'department_id', department_id FROM encounters
    UNION ALL SELECT 'encounter_diagnoses', encounter_diagnosis_id, 'encounter_id', encounter_id
    FROM encounter_diagnoses
    UNION ALL SELECT 'encounter_diagnoses', encounter_diagnosis_id, 'diagnosis_id', diagnosis_id
    FROM encounter_diagnoses
    UNION ALL SELECT 'encounter_procedures', encounter_procedure_id, 'encounter_id', encounter_id
    FROM encounter_procedures
    UNION ALL SELECT 'encounter_procedures', encounter_procedure_id, 'procedure_id', procedure_id
    FROM encounter_procedures
    UNION ALL SELECT 'billing', billing_id, 'encounter_id', encounter_id FROM billing
)
SELECT child_table, child_id, column_name, id AS missing_id
FROM children ANTI JOIN parents USING (column_name, id)
WHERE id IS NOT NULL
