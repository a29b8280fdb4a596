SELECT ledger, side, in_currency AS currency_id, partner_id,
       sum(intv0) AS intv0, sum(intv1) AS intv1, sum(intv2) AS intv2, sum(intv3) AS intv3,
       sum(intv4) AS intv4, sum(intv5) AS intv5, sum(balance) AS balance
FROM aged
WHERE filtered AND is_company AND in_currency <> 0
GROUP BY ALL
