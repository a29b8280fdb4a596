SELECT ledger, line_id, side, kind, partner_id, date, ref, balance, days
FROM aged WHERE NOT filtered AND in_currency = 0
