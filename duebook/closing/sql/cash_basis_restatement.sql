-- Every payment meets every content line of its invoice.
WITH payments AS (
    SELECT ledger, dr AS due, cr AS paying, amount FROM links
    WHERE dr.side = 'receivable' AND dr.move_type = 'out_invoice' AND dr.debit > 0
    UNION ALL
    SELECT ledger, cr, dr, amount FROM links
    WHERE cr.side = 'payable' AND cr.move_type = 'in_invoice' AND cr.credit > 0
), shares AS (
    SELECT ledger, due.side, due.move_id, date_trunc('month', paying.date)::DATE AS month,
           amount::DOUBLE / (SELECT sum(greatest(if(l.side = 'receivable', debit, credit), 0))
                             FROM booked AS l WHERE l.ledger = p.ledger AND l.side = due.side
                                                AND l.move_id = due.move_id)::DOUBLE AS part
    FROM payments AS p
    WHERE amount > 0 AND due.posted AND paying.posted AND paying.date IS NOT NULL
      AND EXISTS (FROM move_lines AS l JOIN accounts AS a ON a.ledger = l.ledger AND a.id = account_id
                  WHERE l.ledger = p.ledger AND l.move_id = paying.move_id
                    AND internal_type = 'liquidity')
)
SELECT ledger, s.side, month, account_id, count(DISTINCT move_id) AS invoices,
       fsum(part * if(s.side = 'receivable', -net_debit, net_debit)::DOUBLE) AS realised
FROM shares AS s JOIN booked AS l USING (ledger, move_id)
WHERE l.side IS NULL
GROUP BY ALL
