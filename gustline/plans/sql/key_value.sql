SELECT * FROM $key_values
