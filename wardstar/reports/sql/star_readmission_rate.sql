-- uses: facts, dated_returns
SELECT
    facts.specialty_name,
    count(DISTINCT encounter_id) AS index_admissions,
    count(DISTINCT return_id) AS readmissions,
    (2000000 * readmissions + index_admissions) // (2 * index_admissions) / 10000 readmission_rate
FROM facts LEFT JOIN dated_returns ON stay_id = encounter_id
WHERE encounter_type = 'Inpatient'
GROUP BY facts.specialty_name
