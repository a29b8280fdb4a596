SELECT ledger, line_id, side, kind, partner_id, date, ref, balance
FROM items WHERE filtered AND in_currency = 0 AND (kind = 'payment' OR depot_id IN (1, 2, 6))
