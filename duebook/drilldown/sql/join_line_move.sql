SELECT ledger, line_id, side, move_id, move_name, move_type
FROM booked WHERE posted AND side IS NOT NULL
