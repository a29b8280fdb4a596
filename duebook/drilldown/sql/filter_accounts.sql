SELECT ledger, line_id, side, kind, partner_id, date, ref, balance
FROM items WHERE filtered AND in_currency = 0 AND has_account AND account_id IN (1, 3)
