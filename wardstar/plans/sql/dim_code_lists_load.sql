SELECT
    dimension, row_number() OVER (PARTITION BY dimension ORDER BY natural_id) AS member_key,
    natural_id, code, label
FROM (
    SELECT 'dim_specialty', specialty_id, specialty_code, specialty_name FROM specialties
    UNION ALL SELECT 'dim_department', department_id, NULL, department_name FROM departments
    UNION ALL SELECT 'dim_diagnosis', * FROM diagnosis_codes
    UNION ALL SELECT 'dim_procedure', * FROM procedure_codes
) members (dimension, natural_id, code, label)
