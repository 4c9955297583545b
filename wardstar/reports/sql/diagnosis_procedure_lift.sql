-- uses: code_pairings
WITH pairs AS (
    SELECT DISTINCT * FROM code_pairings WHERE icd10_code IS NOT NULL AND cpt_code IS NOT NULL
)
SELECT
    icd10_code, cpt_code, pair_encounters, diagnosis_encounters, procedure_encounters,
    pair_encounters / diagnosis_encounters AS confidence,
    confidence * (SELECT count(DISTINCT encounter_id) FROM pairs) / procedure_encounters AS lift
FROM (SELECT icd10_code, cpt_code, count(*) AS pair_encounters FROM pairs GROUP BY ALL)
JOIN (
    SELECT icd10_code, count(DISTINCT encounter_id) AS diagnosis_encounters FROM pairs GROUP BY ALL
) USING (icd10_code)
JOIN (
    SELECT cpt_code, count(DISTINCT encounter_id) AS procedure_encounters FROM pairs GROUP BY ALL
) USING (cpt_code)
WHERE pair_encounters >= 5
