SELECT row_number() OVER (ORDER BY entry, partner_name NULLS LAST, partner_id) AS position,
       partner_id, partner_name,
       sum(intv0) AS intv0, sum(intv1) AS intv1, sum(intv2) AS intv2, sum(intv3) AS intv3,
       sum(intv4) AS intv4, sum(intv5) AS intv5, sum(balance) AS balance
FROM report_rows
JOIN (VALUES (1, 'coast'), (2, 'north'), (3, 'kiosk'), (4, 'upland'), (5, 'coast'))
    AS listed(entry, ledger) USING (ledger)
WHERE side = 'receivable' AND NOT filtered
GROUP BY entry, partner_id, partner_name
