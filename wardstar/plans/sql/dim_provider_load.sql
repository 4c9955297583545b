SELECT
    row_number() OVER (ORDER BY provider_id) AS provider_key,
    provider_id, first_name || ' ' || last_name AS provider_name, credential,
    specialty_name, department_name
FROM providers JOIN specialties USING (specialty_id) JOIN departments USING (department_id)
