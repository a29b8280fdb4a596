SELECT ledger, line_id,
       concat_ws(',',
           if(has_move, NULL, 'no_move'),
           if(has_account, NULL, 'no_account'),
           if(date IS NULL, 'no_date', NULL),
           if(debit + credit + amount_residual IS NULL, 'no_amount', NULL),
           if(least(debit, credit) < 0, 'negative_amount', NULL),
           if(debit <> 0 AND credit <> 0, 'both_sides', NULL),
           if(side IS NOT NULL AND NOT has_partner, 'no_partner', NULL),
           if(side IS NOT NULL AND move_type IN ('out_invoice', 'in_invoice')
              AND date_maturity IS NULL, 'no_due_date', NULL)) AS reasons,
       amount_residual
FROM booked
WHERE reasons <> ''
