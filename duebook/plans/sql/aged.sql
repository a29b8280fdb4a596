-- The items in 30-day buckets at the close.
SELECT *,
       DATE '2024-06-30' - date AS days,
       if(days < 0, balance, 0) AS intv0,
       if(days BETWEEN 0 AND 30, balance, 0) AS intv1,
       if(days BETWEEN 31 AND 60, balance, 0) AS intv2,
       if(days BETWEEN 61 AND 90, balance, 0) AS intv3,
       if(days BETWEEN 91 AND 120, balance, 0) AS intv4,
       if(days > 120, balance, 0) AS intv5
FROM items
