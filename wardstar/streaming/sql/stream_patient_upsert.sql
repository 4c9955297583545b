-- uses: current_patients
SELECT * EXCLUDE (current_age) FROM current_patients
