SELECT ledger, line_id, side, account_id FROM booked
