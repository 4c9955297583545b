-- uses: facts, fact_diagnoses
SELECT
    icd10_code, count(DISTINCT encounter_id) AS total_encounters,
    count(DISTINCT patient_id) AS unique_patients
FROM fact_diagnoses JOIN facts USING (encounter_id)
WHERE diagnosis_sequence = 1
GROUP BY ALL
