WITH stays AS (
    SELECT * FROM encounters WHERE encounter_type = 'Inpatient' AND discharge_date > encounter_date
)
SELECT
    s.encounter_id, patient_id, earlier.encounter_id AS earlier_stay_id,
    date_sub('second', s.encounter_date, least(s.discharge_date, earlier.discharge_date))
        AS overlap_seconds
FROM stays s JOIN stays earlier USING (patient_id)
WHERE (earlier.encounter_date, earlier.encounter_id) < (s.encounter_date, s.encounter_id)
    AND s.encounter_date < earlier.discharge_date
QUALIFY row_number() OVER (
    PARTITION BY s.encounter_id ORDER BY earlier.discharge_date DESC, earlier.encounter_id DESC
) = 1
