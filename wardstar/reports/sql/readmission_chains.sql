WITH RECURSIVE stays AS (
    SELECT * FROM encounters
    WHERE encounter_type = 'Inpatient' AND patient_id IS NOT NULL AND encounter_date IS NOT NULL
        AND (discharge_date >= encounter_date) IS NOT FALSE
), successors AS (
    SELECT
        s.encounter_id,
        first(n.encounter_id ORDER BY n.encounter_date, n.encounter_id) AS next_stay_id
    FROM stays s
    LEFT JOIN stays n ON n.patient_id = s.patient_id AND n.encounter_date > s.discharge_date
        AND n.encounter_date <= s.discharge_date + INTERVAL 720 HOUR
    GROUP BY s.encounter_id
), walk (encounter_id, reached, steps) AS (
    SELECT encounter_id, encounter_id, 0 FROM stays
    UNION ALL
    SELECT walk.encounter_id, next_stay_id, steps + 1
    FROM walk JOIN successors s ON s.encounter_id = reached
    WHERE next_stay_id IS NOT NULL
)
SELECT
    encounter_id, next_stay_id, arg_max(reached, steps) AS last_stay_id,
    max(steps) AS readmissions_ahead
FROM successors JOIN walk USING (encounter_id)
GROUP BY ALL
