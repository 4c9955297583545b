-- The ids of the rows that meet their constraints. A null passes every check, hence IS NOT FALSE.
WITH ok_specialties AS (
    SELECT specialty_id FROM specialties
    WHERE (length(specialty_name) <= 100 AND length(specialty_code) <= 10) IS NOT FALSE
), ok_departments AS (
    SELECT department_id FROM departments WHERE (length(department_name) <= 100) IS NOT FALSE
), ok_diagnosis_codes AS (
    SELECT diagnosis_id FROM diagnosis_codes
    WHERE (length(icd10_code) <= 10 AND length(icd10_description) <= 200) IS NOT FALSE
), ok_procedure_codes AS (
    SELECT procedure_id FROM procedure_codes
    WHERE (length(cpt_code) <= 10 AND length(cpt_description) <= 200) IS NOT FALSE
), ok_patients AS (
    SELECT patient_id FROM patients p
    WHERE (
        length(first_name) <= 100 AND length(last_name) <= 100
        AND length(gender) <= 1 AND length(mrn) <= 20
    ) IS NOT FALSE
        AND NOT EXISTS (FROM patients o WHERE o.mrn = p.mrn AND o.patient_id < p.patient_id)
), ok_providers AS (
    SELECT provider_id FROM providers
    WHERE (
        length(first_name) <= 100 AND length(last_name) <= 100 AND length(credential) <= 20
    ) IS NOT FALSE
        AND (specialty_id IS NULL OR specialty_id IN (FROM ok_specialties))
        AND (department_id IS NULL OR department_id IN (FROM ok_departments))
), ok_encounters AS (
    SELECT encounter_id FROM encounters
    WHERE (length(encounter_type) <= 50) IS NOT FALSE
        AND (patient_id IS NULL OR patient_id IN (FROM ok_patients))
        AND (provider_id IS NULL OR provider_id IN (FROM ok_providers))
        AND (department_id IS NULL OR department_id IN (FROM ok_departments))
)
SELECT 'specialties' AS table_name, specialty_id AS row_id FROM ok_specialties
UNION ALL SELECT 'departments', department_id FROM ok_departments
UNION ALL SELECT 'diagnosis_codes', diagnosis_id FROM ok_diagnosis_codes
UNION ALL SELECT 'procedure_codes', procedure_id FROM ok_procedure_codes
UNION ALL SELECT 'patients', patient_id FROM ok_patients
UNION ALL SELECT 'providers', provider_id FROM ok_providers
UNION ALL SELECT 'encounters', encounter_id FROM ok_encounters
UNION ALL SELECT 'encounter_diagnoses', encounter_diagnosis_id FROM encounter_diagnoses
WHERE (encounter_id IS NULL OR encounter_id IN (FROM ok_encounters))
    AND (diagnosis_id IS NULL OR diagnosis_id IN (FROM ok_diagnosis_codes))
UNION ALL SELECT 'encounter_procedures', encounter_procedure_id FROM encounter_procedures
WHERE (encounter_id IS NULL OR encounter_id IN (FROM ok_encounters))
    AND (procedure_id IS NULL OR procedure_id IN (FROM ok_procedure_codes))
UNION ALL SELECT 'billing', billing_id FROM billing
WHERE (encounter_id IS NULL OR encounter_id IN (FROM ok_encounters))
    AND (length(claim_status) <= 50) IS NOT FALSE
