SELECT ledger, id AS move_id, name AS move_name, move_type FROM moves WHERE state = 'posted'
