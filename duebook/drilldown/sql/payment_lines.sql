SELECT ledger, line_id, side, move_id, partner_id, date, ref
FROM booked WHERE side = 'receivable' AND credit <> 0 OR side = 'payable' AND debit <> 0
