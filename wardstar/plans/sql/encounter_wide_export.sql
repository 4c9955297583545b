-- uses: facts, fact_diagnoses, fact_procedures
SELECT
    encounter_id, patient_id, encounter_type, encounter_date, specialty_name, department_name,
    coalesce((
        SELECT list(icd10_code ORDER BY diagnosis_sequence NULLS LAST, icd10_code)
        FROM fact_diagnoses WHERE encounter_id = f.encounter_id AND icd10_code IS NOT NULL
    ), []) AS icd10_codes,
    coalesce((
        SELECT list(cpt_code ORDER BY procedure_date NULLS LAST, cpt_code)
        FROM fact_procedures WHERE encounter_id = f.encounter_id AND cpt_code IS NOT NULL
    ), []) AS cpt_codes,
    total_allowed_amount
FROM facts f
