SELECT ledger, line_id, side, partner_id, move_name, depot_id, date AS due_date, days, balance
FROM aged
WHERE kind = 'open' AND filtered AND in_currency = 0
