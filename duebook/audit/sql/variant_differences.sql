SELECT ledger, side, partner_id,
       count(*) FILTER (NOT filtered) AS basic_items, count(*) FILTER (filtered) AS filtered_items,
       sum(if(filtered, 0, balance)) AS basic_balance,
       sum(if(filtered, balance, 0)) AS filtered_balance,
       filtered_balance - basic_balance AS difference
FROM report_rows
GROUP BY ledger, side, partner_id
HAVING basic_items <> filtered_items OR basic_balance <> filtered_balance
