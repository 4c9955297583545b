-- The diagnosis rows of facts whose code exists.
-- uses: facts
SELECT j.*, c.icd10_code
FROM encounter_diagnoses j JOIN diagnosis_codes c USING (diagnosis_id)
WHERE encounter_id IN (SELECT encounter_id FROM facts)
