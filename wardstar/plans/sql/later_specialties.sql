SELECT * FROM specialties_next
