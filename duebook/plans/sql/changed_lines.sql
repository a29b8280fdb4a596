-- The journal lines after the whole change feed.
SELECT * FROM move_lines AS l
WHERE NOT EXISTS (FROM line_changes AS c WHERE c.ledger = l.ledger AND c.line_id = l.id)
UNION ALL BY NAME
SELECT line_id AS id, * EXCLUDE (change_id, line_id, op, changed_at)
FROM line_changes
QUALIFY row_number() OVER (PARTITION BY ledger, line_id ORDER BY change_id DESC) = 1
    AND op <> 'delete'
