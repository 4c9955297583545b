WITH states AS (
    SELECT *, (first_name, last_name, date_of_birth, gender, mrn) AS state
    FROM (
        SELECT * FROM patient_updates WHERE patient_id IS NOT NULL AND changed_at IS NOT NULL
        UNION ALL BY NAME SELECT * FROM patients
    )
    QUALIFY row_number() OVER (PARTITION BY patient_id, changed_at ORDER BY update_id DESC) = 1
), versions AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY patient_id ORDER BY changed_at NULLS FIRST)
)
SELECT
    patient_id, changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to,
    lead(changed_at) OVER in_time IS NULL AS is_current,
    first_name, last_name, date_of_birth, gender, mrn
FROM versions
WINDOW in_time AS (PARTITION BY patient_id ORDER BY changed_at NULLS FIRST)
