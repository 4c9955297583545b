-- uses: facts
SELECT
    specialty_name, year(encounter_date)::INTEGER AS admission_year,
    count(*) AS stay_count, sum(length_of_stay)::BIGINT AS total_days,
    avg(length_of_stay) AS mean_days,
    list_sort(list(length_of_stay))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(length_of_stay))[(9 * count(*) + 9) // 10] AS p90_days,
    max(length_of_stay) AS max_days
FROM facts
WHERE encounter_type = 'Inpatient' AND encounter_date IS NOT NULL AND discharge_date IS NOT NULL
GROUP BY ALL
