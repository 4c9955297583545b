WITH all_rows (table_name, id, content) AS (
    SELECT 'specialties', specialty_id, to_json(row(*COLUMNS(* EXCLUDE specialty_id)))
    FROM specialties
    UNION ALL SELECT 'departments', department_id, to_json(row(*COLUMNS(* EXCLUDE department_id)))
    FROM departments
    UNION ALL SELECT 'diagnosis_codes', diagnosis_id, to_json(row(*COLUMNS(* EXCLUDE diagnosis_id)))
    FROM diagnosis_codes
    UNION ALL SELECT 'procedure_codes', procedure_id, to_json(row(*COLUMNS(* EXCLUDE procedure_id)))
    FROM procedure_codes
    UNION ALL SELECT 'patients', patient_id, to_json(row(*COLUMNS(* EXCLUDE patient_id)))
    FROM patients
    UNION ALL SELECT 'providers', provider_id, to_json(row(*COLUMNS(* EXCLUDE provider_id)))
    FROM providers
    UNION ALL SELECT 'encounters', encounter_id, to_json(row(*COLUMNS(* EXCLUDE encounter_id)))
    FROM encounters
    UNION ALL SELECT 'encounter_diagnoses', id, to_json(row(*COLUMNS(* EXCLUDE id)))
    FROM encounter_diagnoses j (id)
    UNION ALL SELECT 'encounter_procedures', id, to_json(row(*COLUMNS(* EXCLUDE id)))
    FROM encounter_procedures j (id)
    UNION ALL SELECT 'billing', billing_id, to_json(row(*COLUMNS(* EXCLUDE billing_id)))
    FROM billing
    UNION ALL SELECT 'patient_updates', update_id, to_json(row(*COLUMNS(* EXCLUDE update_id)))
    FROM patient_updates
    UNION ALL SELECT 'claim_feed', message_id, to_json(row(*COLUMNS(* EXCLUDE message_id)))
    FROM claim_feed
), names (table_name) AS (
    SELECT unnest([
        'specialties', 'departments', 'diagnosis_codes', 'procedure_codes', 'patients', 'providers',
        'encounters', 'encounter_diagnoses', 'encounter_procedures', 'billing', 'patient_updates',
        'claim_feed'
    ])
)
SELECT
    table_name,
    count(content) AS row_count,
    count(content) - count(id) AS null_keys,
    count(DISTINCT id) FILTER (uses > 1) AS repeated_keys,
    count(id) - count(DISTINCT id) AS surplus_rows,
    count(content) - count(DISTINCT content) AS same_content_rows
FROM names
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS uses FROM all_rows)
    USING (table_name)
GROUP BY table_name
