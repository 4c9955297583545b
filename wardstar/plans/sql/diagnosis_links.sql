-- The diagnosis bridge without its ids, which come in no particular order.
-- uses: fact_diagnoses
SELECT encounter_id, diagnosis_id, diagnosis_sequence FROM fact_diagnoses
