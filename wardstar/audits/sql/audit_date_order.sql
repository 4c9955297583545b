SELECT rule_name, row_id, abs(one::DATE - other::DATE)::INTEGER AS days_off
FROM (
    SELECT 'discharge_before_start', encounter_id, discharge_date, encounter_date
    FROM encounters WHERE discharge_date < encounter_date
    UNION ALL SELECT 'start_before_birth', encounter_id, encounter_date, date_of_birth
    FROM encounters JOIN patients USING (patient_id) WHERE encounter_date::DATE < date_of_birth
    UNION ALL
    SELECT 'procedure_before_start', encounter_procedure_id, procedure_date, encounter_date
    FROM encounter_procedures JOIN encounters USING (encounter_id)
    WHERE procedure_date < encounter_date::DATE
    UNION ALL
    SELECT 'procedure_after_discharge', encounter_procedure_id, procedure_date, discharge_date
    FROM encounter_procedures JOIN encounters USING (encounter_id)
    WHERE procedure_date > discharge_date::DATE
    UNION ALL SELECT 'claim_before_start', billing_id, claim_date, encounter_date
    FROM billing JOIN encounters USING (encounter_id) WHERE claim_date < encounter_date::DATE
) violations (rule_name, row_id, one, other)
