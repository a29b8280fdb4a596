SELECT l.ledger, line_id, partner_id, l.created_at, coalesce(sum(amount), 0) AS applied_in_time,
       credit - applied_in_time AS unapplied
FROM booked AS l
LEFT JOIN reconciliations AS r
    ON r.ledger = l.ledger AND credit_move_id = line_id
   AND r.created_at BETWEEN l.created_at AND l.created_at + INTERVAL 72 HOURS
WHERE side = 'receivable' AND posted AND credit > 0 AND l.created_at IS NOT NULL
GROUP BY l.ledger, line_id, partner_id, l.created_at, credit
HAVING unapplied > 0.01
