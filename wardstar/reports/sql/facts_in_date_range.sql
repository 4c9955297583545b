-- uses: facts
SELECT encounter_id, encounter_date, discharge_date, length_of_stay, total_allowed_amount
FROM facts
WHERE encounter_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
