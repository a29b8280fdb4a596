SELECT ledger, side, partner_id, partner_name, DATE '2024-03-31' - date AS days, date, ref,
       if(days < 0, balance, 0) AS intv0,
       if(days BETWEEN 0 AND 15, balance, 0) AS intv1,
       if(days BETWEEN 16 AND 30, balance, 0) AS intv2,
       if(days BETWEEN 31 AND 45, balance, 0) AS intv3,
       if(days BETWEEN 46 AND 60, balance, 0) AS intv4,
       if(days > 60, balance, 0) AS intv5,
       balance
FROM items
WHERE NOT filtered AND in_currency = 0 AND is_company AND partner_id BETWEEN 1 AND 10
