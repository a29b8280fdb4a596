WITH settlements AS (
    SELECT ledger, amount, dr AS invoice, cr.date - dr.date_maturity AS delay
    FROM links WHERE dr.side = 'receivable' AND dr.move_type = 'out_invoice'
    UNION ALL
    SELECT ledger, amount, cr, dr.date - cr.date_maturity
    FROM links WHERE cr.side = 'payable' AND cr.move_type = 'in_invoice'
)
SELECT ledger, invoice.side AS side, invoice.partner_id AS partner_id, count(*) AS settlements,
       sum(amount) AS amount, sum(amount * delay)::DOUBLE / sum(amount)::DOUBLE AS mean_delay,
       median(delay) AS median_delay,
       sum(if(delay > 0, amount, 0))::DOUBLE / sum(amount)::DOUBLE AS late_share
FROM settlements
WHERE amount > 0 AND invoice.posted AND delay IS NOT NULL
GROUP BY ALL
