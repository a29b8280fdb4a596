SELECT ledger, line_id, partner_id, move_name, days, last_payment, amount_residual AS amount,
       CASE WHEN amount_residual <= 0.02 * debit THEN 'remainder'
            WHEN days > 365 AND coalesce(DATE '2024-06-30' - last_payment > 180, true)
                THEN 'dormant' END AS reason
FROM (SELECT *, DATE '2024-06-30' - date_maturity AS days,
             max(date) FILTER (move_type = 'entry' AND credit > 0 AND partner_id IS NOT NULL
                               AND date <= DATE '2024-06-30')
                 OVER (PARTITION BY ledger, partner_id) AS last_payment
      FROM booked WHERE side = 'receivable' AND posted)
WHERE amount_residual > 0 AND days > 0 AND reason IS NOT NULL
