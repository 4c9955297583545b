-- The members of the dimensions whose lists are given again, as a fresh load numbers them.
-- uses: dim_code_lists_load, dim_provider_load
SELECT * FROM dim_code_lists_load WHERE dimension IN ('dim_specialty', 'dim_department')
UNION ALL BY NAME
SELECT
    'dim_provider' AS dimension, provider_key AS member_key, provider_id AS natural_id,
    provider_name AS label, credential AS code, specialty_name, department_name
FROM dim_provider_load
