WITH payables AS (
    SELECT *, sum(greatest(amount_residual, 0)) OVER (PARTITION BY ledger, partner_id) AS advance
    FROM booked WHERE side = 'payable' AND posted AND is_company
), due AS (
    SELECT *, -amount_residual AS open_amount,
           sum(-amount_residual) OVER (PARTITION BY ledger, partner_id
                                       ORDER BY date_maturity NULLS FIRST, line_id) AS due_so_far
    FROM payables
    WHERE amount_residual < -0.01 AND coalesce(date_maturity <= DATE '2024-07-07', true)
)
SELECT ledger, line_id, partner_id, date_maturity AS due_date, open_amount,
       least(advance, due_so_far) - least(advance, due_so_far - open_amount) AS set_off,
       open_amount - set_off AS to_pay
FROM due
