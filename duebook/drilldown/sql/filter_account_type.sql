SELECT ledger, line_id, side, partner_id, debit, credit, amount_residual
FROM booked WHERE side IS NOT NULL
