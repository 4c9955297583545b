-- The list has not been given again yet.
SELECT * FROM departments
