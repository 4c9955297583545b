WITH visits AS (
    SELECT *, greatest(encounter_date, discharge_date) AS ended
    FROM encounters WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
), openings AS (
    SELECT
        *,
        (encounter_date > INTERVAL 720 HOUR + max(ended) OVER (
            PARTITION BY patient_id ORDER BY encounter_date, encounter_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) IS NOT FALSE AS opens
    FROM visits
), numbered AS (
    SELECT
        *,
        sum(opens::INTEGER) OVER (
            PARTITION BY patient_id ORDER BY encounter_date, encounter_id
        )::INTEGER AS episode_number
    FROM openings
)
SELECT
    patient_id, episode_number, min(encounter_date) AS episode_start, max(ended) AS episode_end,
    count(*) AS encounter_count, count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_stays
FROM numbered
GROUP BY ALL
