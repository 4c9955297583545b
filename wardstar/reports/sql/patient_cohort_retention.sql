-- uses: facts
WITH visits AS (
    SELECT
        patient_id, encounter_date,
        date_trunc('month', min(encounter_date) OVER (PARTITION BY patient_id)) AS cohort
    FROM facts
    WHERE encounter_date IS NOT NULL
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, encounter_date)::INTEGER AS months_since,
    count(DISTINCT patient_id) AS active_patients,
    count(DISTINCT patient_id) / any_value(size) AS retention
FROM visits
JOIN (SELECT cohort, count(DISTINCT patient_id) AS size FROM visits GROUP BY ALL) USING (cohort)
GROUP BY ALL
