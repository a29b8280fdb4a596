SELECT m.ledger, m.id AS move_id, warehouse_id, d.id AS depot_id
FROM moves AS m LEFT JOIN depots AS d ON d.ledger = m.ledger AND d.id = warehouse_id
