-- The items of all four rule sets under each currency filter, for all partners.
SELECT * REPLACE (report_side AS side), 'payment' AS kind, date AS posting_date,
       applied - gross AS balance
FROM netted
WHERE abs(applied - gross) > 0.01 AND (posted OR (report_side = 'receivable' AND NOT filtered))
UNION ALL
SELECT * REPLACE (date_maturity AS date, move_name AS ref), 'open', netted.date,
       if(side = 'payable', abs(amount_residual), amount_residual)
FROM netted
WHERE side = report_side AND posted AND currency_matches
  AND CASE WHEN side = 'payable' THEN credit <> 0 AND abs(amount_residual) > 0.01
           WHEN filtered THEN amount_residual > 0
           ELSE move_type = 'out_invoice' AND amount_residual <> 0 END
