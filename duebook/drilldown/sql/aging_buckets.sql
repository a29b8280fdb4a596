SELECT ledger, line_id, side, kind, days, intv0, intv1, intv2, intv3, intv4, intv5, balance
FROM aged WHERE NOT filtered AND in_currency = 0
