-- uses: listed_members, listed_members on later as relisted
WITH paired AS (
    SELECT
        dimension, natural_id, b.member_key AS old_key,
        a.label, a.code, a.specialty_name, a.department_name,
        CASE
            WHEN b.member_key IS NULL THEN 'inserted'
            WHEN a.member_key IS NULL THEN 'removed'
            WHEN [a.label, a.code, a.specialty_name, a.department_name] IS DISTINCT FROM
                [b.label, b.code, b.specialty_name, b.department_name] THEN 'updated'
            ELSE 'unchanged'
        END AS outcome
    FROM listed_members b FULL JOIN relisted a USING (dimension, natural_id)
)
SELECT
    dimension, natural_id, old_key,
    CASE outcome
        WHEN 'removed' THEN NULL
        WHEN 'inserted' THEN count(old_key) OVER (PARTITION BY dimension)
            + row_number() OVER (PARTITION BY dimension, outcome ORDER BY natural_id)
        ELSE old_key
    END AS member_key,
    label, code, specialty_name, department_name, outcome
FROM paired
