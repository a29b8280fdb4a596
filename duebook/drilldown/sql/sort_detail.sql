SELECT ledger,
       row_number() OVER (PARTITION BY ledger ORDER BY name NULLS LAST, date DESC NULLS FIRST,
                          partner_id, ref NULLS LAST, balance) AS position,
       partner_id, partner_name, date, ref, balance
FROM report_rows
WHERE side = 'payable' AND NOT filtered
