SELECT l.ledger, line_id, partner_id, coalesce(debit, 0) AS gross,
       coalesce(sum(amount), 0) AS applied,
       count(r.ledger) AS applications, applied - coalesce(debit, 0) AS balance
FROM booked AS l LEFT JOIN reconciliations AS r ON r.ledger = l.ledger AND debit_move_id = line_id
WHERE side = 'payable' AND posted
GROUP BY l.ledger, line_id, partner_id, debit
HAVING abs(balance) > 0.01
