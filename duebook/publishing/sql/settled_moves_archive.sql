-- Staying live spreads along reconciliations from every move that has a line which is not closed.
WITH RECURSIVE hops AS (
    SELECT ledger, dr.move_id, cr.move_id AS other_id, cr.has_move AS is_whole FROM links
    UNION ALL
    SELECT ledger, cr.move_id, dr.move_id, dr.has_move FROM links
), live(ledger, move_id) AS (
    (SELECT ledger, move_id FROM lines
     WHERE NOT coalesce(date <= DATE '2023-12-31' AND amount_residual = 0, false)
     UNION SELECT ledger, move_id FROM items WHERE in_currency = 0
     UNION SELECT ledger, move_id FROM hops WHERE is_whole IS NOT TRUE)
    UNION
    SELECT ledger, other_id FROM live JOIN hops USING (ledger, move_id)
)
SELECT m.ledger, m.id AS move_id,
       if(n_lines IS NULL OR live.move_id IS NOT NULL, 'live', 'archive') AS store,
       coalesce(n_lines, 0) AS line_count, coalesce(n_links, 0) AS link_count
FROM moves AS m
LEFT JOIN live ON live.ledger = m.ledger AND live.move_id = m.id
LEFT JOIN (SELECT ledger, move_id, count(*) AS n_lines FROM lines GROUP BY ALL) AS l
    ON l.ledger = m.ledger AND l.move_id = m.id
LEFT JOIN (SELECT ledger, dr.move_id, count(*) AS n_links FROM links GROUP BY ALL) AS k
    ON k.ledger = m.ledger AND k.move_id = m.id
