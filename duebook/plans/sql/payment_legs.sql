-- The gross and applied amounts that the filtered reports net.
SELECT ledger, line_id, side, currency_id, if(side = 'receivable', credit, debit) AS gross
FROM booked WHERE side IS NOT NULL AND gross <> 0
UNION ALL BY NAME
SELECT ledger, credit_move_id AS line_id, 'receivable' AS side, credit_currency_id AS currency_id,
       amount AS applied
FROM links WHERE dr.side = 'receivable' AND dr.credit = 0
UNION ALL BY NAME
SELECT ledger, debit_move_id AS line_id, 'payable' AS side, debit_currency_id AS currency_id,
       amount AS applied
FROM links WHERE cr.side = 'payable'
