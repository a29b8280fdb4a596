SELECT ledger, side, line_id, partner_id, date, ref, gross, applied, balance
FROM items
WHERE kind = 'payment' AND NOT filtered AND in_currency = 0
