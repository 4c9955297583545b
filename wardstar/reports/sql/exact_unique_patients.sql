-- The counts that the patient sketches estimate.
-- uses: specialty_encounters
SELECT specialty_name, period, count(*) AS total_encounters, count(DISTINCT patient_id) AS patients
FROM (
    SELECT
        *, unnest([strftime(encounter_date, '%Y-%m'), strftime(encounter_date, '%Y'), 'all']) period
    FROM specialty_encounters
    WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
)
GROUP BY ALL
