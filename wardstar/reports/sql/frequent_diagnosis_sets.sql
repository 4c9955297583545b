WITH RECURSIVE codes AS (
    SELECT DISTINCT encounter_id, icd10_code AS code
    FROM encounter_diagnoses JOIN diagnosis_codes USING (diagnosis_id)
    WHERE icd10_code IS NOT NULL AND encounter_id IN (SELECT encounter_id FROM encounters)
), sizes AS (
    SELECT count(DISTINCT encounter_id) AS n, greatest((n + 999) // 1000, 5) AS needed FROM codes
), contained (encounter_id, items) AS (
    SELECT encounter_id, [code] FROM codes
    UNION ALL
    SELECT encounter_id, list_append(items, code)
    FROM contained JOIN codes USING (encounter_id)
    WHERE code > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, code) >= (SELECT needed FROM sizes)
)
SELECT
    array_to_string(items, '|') AS code_set, len(items)::INTEGER AS set_size,
    count(*) AS encounter_count, count(*) / (SELECT n FROM sizes) AS support
FROM contained
WHERE len(items) > 1
GROUP BY items
