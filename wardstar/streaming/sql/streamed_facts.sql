-- The streamed fact without its keys, which depend on the order of arrival.
-- uses: facts
SELECT
    encounter_id, patient_id, encounter_type, date_key, diagnosis_count, procedure_count,
    total_allowed_amount
FROM facts
