-- The procedure bridge without its ids, which come in no particular order.
-- uses: fact_procedures
SELECT encounter_id, procedure_id, strftime(procedure_date, '%Y%m%d')::INTEGER AS procedure_date_key
FROM fact_procedures
