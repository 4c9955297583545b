WITH outcomes AS (
    SELECT
        v.department_id, strftime(v.encounter_date, '%Y-%m') AS month,
        first(n.encounter_type ORDER BY n.encounter_date, n.encounter_id) AS next_type
    FROM encounters v
    LEFT JOIN encounters n ON n.patient_id = v.patient_id
        AND n.encounter_type IN ('ER', 'Inpatient')
        AND n.encounter_date BETWEEN v.discharge_date AND v.discharge_date + INTERVAL 72 HOUR
    WHERE v.encounter_type = 'ER' AND v.patient_id IS NOT NULL
        AND v.discharge_date > v.encounter_date
    GROUP BY v.encounter_id, v.department_id, month
)
SELECT
    department_id, month, count(*) AS visits,
    count(*) FILTER (next_type = 'Inpatient') AS admitted,
    count(*) FILTER (next_type = 'ER') AS revisited,
    (2000000 * count(next_type) + visits) // (2 * visits) / 10000 AS followed_rate
FROM outcomes
GROUP BY department_id, month
