SELECT * FROM changed_lines
