-- The weighted edges of the provider network.
SELECT source, provider_id AS target, count(*) AS weight
FROM (
    SELECT
        provider_id, lag(provider_id) OVER in_time AS source,
        encounter_date - lag(encounter_date) OVER in_time AS gap
    FROM encounters
    WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL
        AND provider_id IN (SELECT provider_id FROM providers)
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY encounter_date, encounter_id)
)
WHERE source <> provider_id AND gap <= INTERVAL 720 HOUR
GROUP BY ALL
