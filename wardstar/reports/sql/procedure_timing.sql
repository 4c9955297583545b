-- uses: facts, fact_procedures
SELECT
    cpt_code, (procedure_date - encounter_date)::INTEGER AS day_of_stay,
    count(*) AS procedure_count, count(DISTINCT encounter_id) AS stay_count
FROM fact_procedures JOIN facts USING (encounter_id)
WHERE encounter_type = 'Inpatient'
GROUP BY ALL
