WITH stays AS (
    SELECT * FROM encounters
    WHERE encounter_type = 'Inpatient' AND department_id IN (SELECT department_id FROM departments)
), days AS (
    SELECT generate_series(min(encounter_date)::DATE, max(encounter_date)::DATE, INTERVAL 1 DAY)
    FROM stays
)
SELECT
    d.department_id, midnight::DATE AS census_date,
    count(encounter_id) FILTER (discharge_date > midnight) AS occupied_beds,
    count(encounter_id) FILTER (discharge_date IS NULL) AS open_stays,
    occupied_beds > capacity AS over_capacity
FROM (SELECT *, unnest((FROM days)) AS midnight FROM departments) d
LEFT JOIN stays ON stays.department_id = d.department_id AND encounter_date <= midnight
GROUP BY d.department_id, capacity, midnight
