-- Every line with everything that its account, move, depot and partner say about it.
SELECT l.*,
       if(a.internal_type IN ('receivable', 'payable'), a.internal_type, NULL) AS side,
       a.id IS NOT NULL AS has_account,
       a.company_id,
       m.id IS NOT NULL AS has_move,
       coalesce(m.state = 'posted', false) AS posted,
       m.name AS move_name,
       m.move_type,
       d.id AS depot_id,
       p.id IS NOT NULL AS has_partner,
       p.is_company,
       p.credit_limit,
       p.name,
       upper(replace(p.name, 'ß', 'SS')) AS partner_name,
       coalesce(l.debit, 0) - coalesce(l.credit, 0) AS net_debit,
       if(a.internal_type = 'payable', -1, 1) AS direction
FROM lines AS l
LEFT JOIN accounts AS a ON a.ledger = l.ledger AND a.id = l.account_id
LEFT JOIN moves AS m ON m.ledger = l.ledger AND m.id = l.move_id
LEFT JOIN depots AS d ON d.ledger = l.ledger AND d.id = m.warehouse_id
LEFT JOIN partners AS p ON p.ledger = l.ledger AND p.id = l.partner_id
