-- uses: code_pairings
SELECT icd10_code, cpt_code, count(*) AS number_of_visits_with_this_pair
FROM code_pairings
GROUP BY ALL
