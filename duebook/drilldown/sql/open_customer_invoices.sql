SELECT ledger, line_id, side, kind, partner_id, date, ref, balance
FROM items WHERE NOT filtered AND in_currency = 0 AND kind = 'open' AND side = 'receivable'
