-- uses: facts, code_pairings
SELECT
    specialty_name,
    row_number() OVER (
        PARTITION BY specialty_name ORDER BY count(DISTINCT encounter_id) DESC, icd10_code, cpt_code
    )::INTEGER AS pair_rank,
    icd10_code, cpt_code, count(DISTINCT encounter_id) AS encounter_count
FROM code_pairings JOIN facts USING (encounter_id)
WHERE icd10_code IS NOT NULL AND cpt_code IS NOT NULL
GROUP BY specialty_name, icd10_code, cpt_code
QUALIFY pair_rank <= 10
