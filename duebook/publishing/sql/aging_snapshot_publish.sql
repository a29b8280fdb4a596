SELECT report_date, ledger, side, partner_id, partner_name,
       sum(if(days < 0, balance, 0)) AS intv0,
       sum(if(days BETWEEN 0 AND 30, balance, 0)) AS intv1,
       sum(if(days BETWEEN 31 AND 60, balance, 0)) AS intv2,
       sum(if(days BETWEEN 61 AND 90, balance, 0)) AS intv3,
       sum(if(days BETWEEN 91 AND 120, balance, 0)) AS intv4,
       sum(if(days > 120, balance, 0)) AS intv5,
       sum(balance) AS balance
FROM (SELECT *, report_date - date AS days
      FROM (SELECT *, unnest(['2024-06-28', '2024-06-29', '2024-06-30'])::DATE AS report_date
            FROM items WHERE NOT filtered AND in_currency = 0 AND is_company))
GROUP BY ALL
