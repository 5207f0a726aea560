SELECT * FROM patients WHERE b_phoneconsent AND phone IS NOT NULL
