-- Every inpatient stay with every encounter in the 720 hours after its discharge.
SELECT
    stay.encounter_id AS stay_id, visit.encounter_id AS return_id, patient_id,
    stay.discharge_date, visit.encounter_date,
    date_sub('second', stay.discharge_date, visit.encounter_date) AS seconds
FROM encounters stay JOIN encounters visit USING (patient_id)
WHERE stay.encounter_type = 'Inpatient' AND stay.discharge_date < visit.encounter_date
    AND visit.encounter_date - stay.discharge_date <= INTERVAL 720 HOUR
