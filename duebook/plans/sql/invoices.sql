-- The dated invoice lines, each with the list of its payments.
SELECT *,
       coalesce((SELECT list({'day': k.cr.date, 'amount': k.amount}) FROM links AS k
                 WHERE k.ledger = i.ledger AND k.debit_move_id = i.line_id), []) AS payments
FROM booked AS i
WHERE side = 'receivable' AND posted AND move_type = 'out_invoice' AND debit > 0
  AND date IS NOT NULL
