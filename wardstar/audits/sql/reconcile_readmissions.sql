-- uses: specialty_encounters, timed_returns, dated_returns
WITH in_source AS (
    SELECT specialty_name, return_id
    FROM specialty_encounters JOIN timed_returns ON stay_id = encounter_id
), in_star AS (
    SELECT specialty_name, return_id FROM dated_returns
), found (side, specialty_name) AS (
    SELECT 'both', specialty_name FROM (FROM in_source INTERSECT FROM in_star)
    UNION ALL SELECT 'source', specialty_name FROM (FROM in_source EXCEPT FROM in_star)
    UNION ALL SELECT 'star', specialty_name FROM (FROM in_star EXCEPT FROM in_source)
    UNION ALL SELECT 'stay', specialty_name FROM specialty_encounters
    WHERE encounter_type = 'Inpatient'
)
SELECT
    specialty_name,
    count(*) FILTER (side = 'both') AS in_both,
    count(*) FILTER (side = 'source') AS source_only,
    count(*) FILTER (side = 'star') AS star_only
FROM found
GROUP BY ALL
