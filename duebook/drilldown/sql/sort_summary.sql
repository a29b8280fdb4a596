SELECT row_number() OVER (ORDER BY ledger, partner_name NULLS LAST, partner_id) AS position,
       partner_id, partner_name,
       sum(intv0) AS intv0, sum(intv1) AS intv1, sum(intv2) AS intv2, sum(intv3) AS intv3,
       sum(intv4) AS intv4, sum(intv5) AS intv5, sum(balance) AS balance
FROM report_rows WHERE side = 'payable' AND NOT filtered
GROUP BY ledger, partner_id, partner_name
