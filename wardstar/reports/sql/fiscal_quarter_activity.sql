-- uses: facts
WITH days (d) AS (
    SELECT unnest(generate_series(min(encounter_date), max(encounter_date), INTERVAL 1 DAY))::DATE
    FROM facts
)
SELECT
    (year(d) + if(month(d) >= 7, 1, 0))::INTEGER AS fiscal_year,
    [3, 4, 1, 2][quarter(d)] AS fiscal_quarter,
    CASE WHEN strftime(d, '%m-%d') IN ('01-01', '05-01', '12-25') THEN 'holiday'
        WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'workday' END AS day_kind,
    count(DISTINCT d) AS calendar_days,
    count(encounter_id) AS total_encounters,
    count(encounter_id) / count(DISTINCT d) AS encounters_per_day
FROM days LEFT JOIN facts ON encounter_date = d
GROUP BY ALL
