SELECT * FROM move_lines
