-- uses: facts
SELECT
    monthname(encounter_date) AS month_name, specialty_name, encounter_type AS encounter_type_name,
    count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients
FROM facts
GROUP BY year(encounter_date), month_name, specialty_name, encounter_type
