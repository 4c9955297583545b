-- uses: facts
SELECT encounter_id, claim_date, is_inpatient_flag FROM facts WHERE encounter_id = 4
