SELECT * FROM patients WHERE nvdate - DATE '2024-01-15' IN (-1, -8, -15, -22)
