SELECT 'specialties' AS table_name, count(*) AS row_count FROM specialties
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'diagnosis_codes', count(*) FROM diagnosis_codes
UNION ALL SELECT 'procedure_codes', count(*) FROM procedure_codes
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'encounter_diagnoses', count(*) FROM encounter_diagnoses
UNION ALL SELECT 'encounter_procedures', count(*) FROM encounter_procedures
UNION ALL SELECT 'billing', count(*) FROM billing
