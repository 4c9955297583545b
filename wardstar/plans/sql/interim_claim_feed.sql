SELECT * FROM claim_feed WHERE received_at < '2025-04-01'
