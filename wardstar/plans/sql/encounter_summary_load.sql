-- uses: facts
SELECT
    grouping(month, specialty_name, encounter_type)::INTEGER AS rollup_level,
    month, specialty_name, encounter_type,
    count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients,
    sum(total_allowed_amount)::DECIMAL(22, 2) AS total_allowed
FROM (SELECT *, strftime(encounter_date, '%Y-%m') AS month FROM facts)
GROUP BY CUBE (month, specialty_name, encounter_type)
HAVING count(*) > 0
