SELECT ledger, partner_id, partner_name,
       CASE WHEN bool_and(side = 'receivable') THEN 'customer'
            WHEN bool_and(side = 'payable') THEN 'vendor' ELSE 'both' END AS role,
       sum(if(side = 'receivable', balance, 0)) AS receivable,
       sum(if(side = 'payable', balance, 0)) AS payable,
       receivable - payable AS net,
       if(receivable > 0 AND payable > 0, least(receivable, payable), 0) AS offsettable
FROM report_rows
WHERE NOT filtered
GROUP BY ledger, partner_id, partner_name
