SELECT ledger, line_id, side, amount_residual
FROM booked WHERE side IS NOT NULL AND abs(amount_residual) > 0.01
