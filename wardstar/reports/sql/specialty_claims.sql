-- The claims whose encounter has a specialty.
-- uses: specialty_encounters
SELECT b.*, strftime(claim_date, '%Y-%m') AS month, specialty_name, encounter_type
FROM billing b JOIN specialty_encounters USING (encounter_id)
