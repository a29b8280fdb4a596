SELECT ledger, side, partner_id,
       sum(intv0) AS intv0, sum(intv1) AS intv1, sum(intv2) AS intv2, sum(intv3) AS intv3,
       sum(intv4) AS intv4, sum(intv5) AS intv5, sum(balance) AS balance
FROM line_month_ends
WHERE month_end = DATE '2023-12-31'
GROUP BY ALL
