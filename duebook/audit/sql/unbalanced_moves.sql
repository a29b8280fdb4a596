SELECT m.ledger, m.id AS move_id, m.name AS move_name, count(l.id) AS line_count,
       coalesce(sum(l.debit), 0) AS debit, coalesce(sum(l.credit), 0) AS credit,
       coalesce(sum(l.debit), 0) - coalesce(sum(l.credit), 0) AS difference
FROM moves AS m LEFT JOIN move_lines AS l ON l.ledger = m.ledger AND l.move_id = m.id
WHERE m.state = 'posted'
GROUP BY ALL
HAVING difference <> 0 OR line_count = 0
