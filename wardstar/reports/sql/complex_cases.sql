-- uses: facts
SELECT encounter_id, diagnosis_count, procedure_count, length_of_stay, is_inpatient_flag
FROM facts
WHERE diagnosis_count >= 3 AND procedure_count >= 2
