-- uses: current_patients
SELECT * EXCLUDE (last_changed_at, current_age) FROM current_patients
