SELECT ledger, partner_id, partner_name, days, date, ref,
       intv0, intv1, intv2, intv3, intv4, intv5, balance
FROM report_rows
WHERE side = 'payable' AND NOT filtered
