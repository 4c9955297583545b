-- The procedure rows of facts whose code exists.
-- uses: facts
SELECT j.*, c.cpt_code
FROM encounter_procedures j JOIN procedure_codes c USING (procedure_id)
WHERE encounter_id IN (SELECT encounter_id FROM facts)
