SELECT side || '_' || shape || if(filtered, '_filtered', '') AS report, ledger,
       if(shape = 'detail', count(*), count(DISTINCT partner_id)) AS row_count,
       count(DISTINCT partner_id) AS partners,
       sum(if(days < 0, balance, 0)) AS intv0,
       sum(if(days BETWEEN 0 AND 45, balance, 0)) AS intv1,
       sum(if(days BETWEEN 46 AND 90, balance, 0)) AS intv2,
       sum(if(days BETWEEN 91 AND 135, balance, 0)) AS intv3,
       sum(if(days BETWEEN 136 AND 180, balance, 0)) AS intv4,
       sum(if(days > 180, balance, 0)) AS intv5,
       sum(balance) AS balance
FROM (SELECT *, DATE '2024-05-31' - date AS days, unnest(['detail', 'summary']) AS shape
      FROM items WHERE in_currency = 0 AND is_company)
GROUP BY side, shape, filtered, ledger
