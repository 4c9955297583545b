-- Every inpatient fact with every fact 1 to 30 calendar days after its discharge.
-- uses: facts
SELECT
    stay.encounter_id AS stay_id, visit.encounter_id AS return_id, stay.specialty_name,
    visit.encounter_type AS return_type
FROM facts stay JOIN facts visit USING (patient_id)
WHERE stay.encounter_type = 'Inpatient'
    AND visit.encounter_date - stay.discharge_date BETWEEN 1 AND 30
