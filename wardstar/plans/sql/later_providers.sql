SELECT * FROM providers_next
