-- uses: facts, fact_diagnoses, fact_procedures, dim_date_load, dim_provider_load
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date_load
UNION ALL SELECT 'dim_patient', count(*) FROM patients
UNION ALL SELECT 'dim_provider', count(*) FROM dim_provider_load
UNION ALL SELECT 'dim_specialty', count(*) FROM specialties
UNION ALL SELECT 'dim_department', count(*) FROM departments
UNION ALL
SELECT 'dim_encounter_type', count(*) FROM (SELECT DISTINCT encounter_type FROM encounters)
UNION ALL SELECT 'dim_diagnosis', count(*) FROM diagnosis_codes
UNION ALL SELECT 'dim_procedure', count(*) FROM procedure_codes
UNION ALL SELECT 'fact_encounters', count(*) FROM facts
UNION ALL SELECT 'bridge_encounter_diagnoses', count(*) FROM fact_diagnoses
UNION ALL SELECT 'bridge_encounter_procedures', count(*) FROM fact_procedures
