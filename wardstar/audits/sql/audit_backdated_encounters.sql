SELECT *, (date_sub('second', encounter_date, high_water_mark) // 86400)::INTEGER AS days_late
FROM (
    SELECT
        encounter_id, encounter_date,
        max(encounter_date) OVER (
            ORDER BY encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS high_water_mark
    FROM encounters
)
WHERE encounter_date + INTERVAL 24 HOUR < high_water_mark
