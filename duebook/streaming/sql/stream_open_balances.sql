SELECT l.ledger, a.internal_type AS side, l.partner_id, count(*) AS open_lines,
       sum(if(a.internal_type = 'payable', -amount_residual, amount_residual)) AS residual
FROM changed_lines AS l
JOIN accounts AS a ON a.ledger = l.ledger AND a.id = l.account_id
JOIN moves AS m ON m.ledger = l.ledger AND m.id = l.move_id
WHERE m.state = 'posted' AND a.internal_type IN ('receivable', 'payable')
  AND abs(amount_residual) > 0.01
GROUP BY ALL
