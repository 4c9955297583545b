SELECT
    row_number() OVER (ORDER BY encounter_type NULLS FIRST) AS encounter_type_key,
    encounter_type AS encounter_type_name
FROM (SELECT DISTINCT encounter_type FROM encounters)
