SELECT ledger, side, category_id, count(DISTINCT partner_id) AS partners,
       sum(intv0) AS intv0, sum(intv1) AS intv1, sum(intv2) AS intv2, sum(intv3) AS intv3,
       sum(intv4) AS intv4, sum(intv5) AS intv5, sum(balance) AS balance
FROM report_rows
LEFT JOIN (SELECT DISTINCT * FROM partner_tags WHERE category_id IS NOT NULL)
    USING (ledger, partner_id)
WHERE filtered
GROUP BY ALL
