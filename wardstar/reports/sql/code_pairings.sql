-- Every diagnosis row with every procedure row of the same existing encounter.
SELECT encounter_id, icd10_code, cpt_code
FROM (encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id))
JOIN (encounter_procedures JOIN procedure_codes USING (procedure_id)) USING (encounter_id)
WHERE encounter_id IN (SELECT encounter_id FROM encounters)
