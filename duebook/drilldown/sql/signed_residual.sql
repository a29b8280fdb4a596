SELECT ledger, line_id, side, kind, amount_residual, balance
FROM items WHERE NOT filtered AND in_currency = 0
