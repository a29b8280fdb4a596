SELECT ledger, line_id, side, kind, partner_id, date, ref, balance, name
FROM report_rows WHERE NOT filtered
