SELECT ledger, debit_move_id, credit_move_id, amount,
       CASE WHEN dr.line_id IS NULL OR cr.line_id IS NULL THEN 'missing_line'
            WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount'
            WHEN dr.account_id IS DISTINCT FROM cr.account_id THEN 'account_mismatch'
            WHEN dr.partner_id IS DISTINCT FROM cr.partner_id THEN 'partner_mismatch'
            WHEN NOT dr.posted OR NOT cr.posted THEN 'unposted'
            WHEN count(*) OVER (PARTITION BY ledger, debit_move_id, credit_move_id, amount,
                                debit_currency_id, credit_currency_id, created_at) > 1
                THEN 'repeated' END AS reason
FROM links
QUALIFY reason IS NOT NULL
