-- uses: facts, dim_patient_load
SELECT
    if(dob <= DATE '2025-02-28', least(current_age // 10 * 10, 90), NULL) AS age_band,
    gender,
    count(DISTINCT p.patient_id) AS patient_count,
    count(DISTINCT f.patient_id) AS active_patients,
    count(encounter_id) AS total_encounters,
    count(*) FILTER (encounter_type = 'Inpatient') AS inpatient_stays,
    coalesce(sum(total_allowed_amount), 0)::DECIMAL(22, 2) AS total_revenue
FROM dim_patient_load p LEFT JOIN facts f ON f.patient_id = p.patient_id
GROUP BY ALL
