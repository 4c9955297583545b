WITH dates (d) AS (
    SELECT encounter_date::DATE FROM encounters
    UNION SELECT procedure_date FROM encounter_procedures
), days (d) AS (
    SELECT unnest(generate_series(
        make_date(year(min(d)), 1, 1), make_date(year(max(d)), 12, 31), INTERVAL 1 DAY
    ))::DATE
    FROM dates
)
SELECT
    strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS full_date,
    year(d)::INTEGER AS year, month(d)::INTEGER AS month, monthname(d) AS month_name,
    quarter(d)::INTEGER AS quarter, (dayofweek(d) + 1)::INTEGER AS day_of_week,
    dayname(d) AS day_name
FROM days
