-- uses: facts, fact_diagnoses, dated_returns
WITH stays AS (
    SELECT
        (
            SELECT icd10_code FROM fact_diagnoses
            WHERE encounter_id = f.encounter_id AND diagnosis_sequence = 1
            ORDER BY diagnosis_id LIMIT 1
        ) AS icd10_code,
        encounter_id IN (
            SELECT stay_id FROM dated_returns
            WHERE return_type = 'Inpatient' AND return_id <> stay_id
        ) AS readmitted
    FROM facts f
    WHERE encounter_type = 'Inpatient' AND discharge_date IS NOT NULL
)
SELECT
    icd10_code, count(*) AS stay_count, count(*) FILTER (readmitted) AS readmitted_stays,
    readmitted_stays / stay_count AS readmitted_share
FROM stays
GROUP BY icd10_code
