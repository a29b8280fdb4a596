SELECT ledger, line_id, report_side AS side, partner_id, date, ref, applied - gross AS balance
FROM netted WHERE NOT filtered AND in_currency = 0 AND abs(balance) > 0.01
