-- The receipts and debts of cash application.
SELECT *, amount_residual < 0 AS is_receipt, abs(amount_residual) AS open_amount
FROM booked WHERE side = 'receivable' AND posted AND abs(amount_residual) > 0.01
