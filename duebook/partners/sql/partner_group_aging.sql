WITH RECURSIVE walks AS (
    SELECT ledger, id AS partner_id, [id] AS path, parent_id FROM partners
    UNION ALL
    SELECT w.ledger, w.partner_id, list_append(w.path, p.id), p.parent_id
    FROM walks AS w JOIN partners AS p ON p.ledger = w.ledger AND p.id = w.parent_id
    WHERE NOT list_contains(w.path, p.id)
), roots AS (
    SELECT ledger, partner_id,
           if(list_contains(path, parent_id),
              list_min(path[list_position(path, parent_id):]), path[-1]) AS root_id
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY ledger, partner_id)
)
SELECT ledger, root_id, root_name, count(DISTINCT partner_id) AS members,
       sum(intv0) AS intv0, sum(intv1) AS intv1, sum(intv2) AS intv2, sum(intv3) AS intv3,
       sum(intv4) AS intv4, sum(intv5) AS intv5, sum(balance) AS balance
FROM aged
JOIN roots USING (ledger, partner_id)
JOIN (SELECT ledger, id AS root_id, name AS root_name FROM partners) USING (ledger, root_id)
WHERE side = 'receivable' AND NOT filtered AND in_currency = 0
GROUP BY ALL
