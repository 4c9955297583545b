-- uses: facts
SELECT
    encounter_key, encounter_id, patient_id, provider_id, date_key, specialty_id, department_id,
    encounter_type, length_of_stay, total_claim_amount, total_allowed_amount, diagnosis_count,
    procedure_count, is_inpatient_flag, encounter_date, discharge_date, claim_date
FROM facts
