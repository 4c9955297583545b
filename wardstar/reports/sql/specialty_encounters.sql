-- The encounters whose provider exists and has a specialty.
SELECT e.*, specialty_name
FROM encounters e JOIN providers USING (provider_id) JOIN specialties USING (specialty_id)
