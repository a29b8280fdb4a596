SELECT level, ledger, side, if(level = 'side', NULL, account_id) AS account_id,
       if(level = 'kind', kind, NULL) AS kind,
       count(*) AS items, count(DISTINCT partner_id) AS partners,
       sum(intv0) AS intv0, sum(intv1) AS intv1, sum(intv2) AS intv2, sum(intv3) AS intv3,
       sum(intv4) AS intv4, sum(intv5) AS intv5, sum(balance) AS balance
FROM (SELECT *, unnest(['kind', 'account', 'side']) AS level FROM report_rows WHERE NOT filtered)
GROUP BY ALL
