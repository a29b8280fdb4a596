SELECT ledger, side, kind, if(kind = 'open', depot_id, NULL) AS depot_id, count(*) AS items,
       sum(intv0) AS intv0, sum(intv1) AS intv1, sum(intv2) AS intv2, sum(intv3) AS intv3,
       sum(intv4) AS intv4, sum(intv5) AS intv5, sum(balance) AS balance
FROM report_rows
WHERE filtered
GROUP BY ALL
