-- uses: facts, dim_provider_load
SELECT
    *,
    rank() OVER (PARTITION BY specialty_name ORDER BY total_revenue DESC)::INTEGER AS revenue_rank
FROM (
    SELECT
        provider_id, p.specialty_name,
        count(encounter_id) AS total_encounters,
        count(DISTINCT patient_id) AS unique_patients,
        count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_stays,
        avg(length_of_stay) FILTER (
            encounter_type = 'Inpatient' AND discharge_date IS NOT NULL
        ) AS mean_length_of_stay,
        coalesce(sum(total_allowed_amount), 0)::DECIMAL(22, 2) AS total_revenue
    FROM dim_provider_load p LEFT JOIN facts USING (provider_id)
    GROUP BY ALL
)
