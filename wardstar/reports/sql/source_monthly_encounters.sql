-- uses: specialty_encounters
SELECT
    strftime(encounter_date, '%Y-%m') AS month, specialty_name, encounter_type,
    count(*) AS total_encounters, count(DISTINCT patient_id) AS unique_patients
FROM specialty_encounters
GROUP BY ALL
