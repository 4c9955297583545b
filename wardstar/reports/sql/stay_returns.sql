-- uses: timed_returns
SELECT
    encounter_id, count(return_id) AS return_count,
    first(return_id ORDER BY r.encounter_date, return_id) AS first_return_id,
    min(seconds) AS seconds_to_return
FROM encounters LEFT JOIN timed_returns r ON stay_id = encounter_id
WHERE encounter_type = 'Inpatient'
GROUP BY encounter_id
