-- uses: facts, code_pairings
SELECT icd10_code, cpt_code, count(*) AS overlap_count
FROM code_pairings JOIN facts USING (encounter_id)
GROUP BY ALL
