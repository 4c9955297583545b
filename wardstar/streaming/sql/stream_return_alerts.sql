-- uses: timed_returns
SELECT return_id, patient_id, stay_id, seconds AS seconds_since_discharge
FROM timed_returns
QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY discharge_date DESC, stay_id) = 1
