-- uses: code_pairings
SELECT
    icd10_code, cpt_code, count(*) AS approx_count,
    (sum(count(*)) OVER ())::BIGINT AS total_pairings
FROM code_pairings
WHERE icd10_code IS NOT NULL AND cpt_code IS NOT NULL
GROUP BY icd10_code, cpt_code
QUALIFY approx_count * 500 >= total_pairings
