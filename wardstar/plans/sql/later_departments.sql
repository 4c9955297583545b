SELECT * FROM departments_next
