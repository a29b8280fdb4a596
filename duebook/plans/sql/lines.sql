-- The journal lines on which all other definitions are built.
SELECT id AS line_id, * EXCLUDE (id) FROM move_lines
