SELECT DISTINCT p.ledger, partner_id, name
FROM partners AS p JOIN partner_tags AS t ON t.ledger = p.ledger AND t.partner_id = p.id
WHERE is_company AND category_id IN (1, 101, 102)
