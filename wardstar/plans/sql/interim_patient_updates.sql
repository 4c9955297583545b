SELECT * FROM patient_updates WHERE received_at < '2025-04-01'
