WITH tokens AS (
    SELECT *, unnest(regexp_extract_all(ref, '[A-Za-z0-9/]+')) AS token
    FROM open_money WHERE is_receipt
)
SELECT DISTINCT ledger, r.line_id AS receipt_line_id, d.line_id AS debt_line_id, d.move_name,
       r.open_amount AS receipt_open, d.open_amount AS debt_open,
       coalesce(r.partner_id = d.partner_id, false) AS same_partner
FROM tokens AS r JOIN open_money AS d USING (ledger)
WHERE NOT d.is_receipt AND regexp_matches(token, '[0-9]')
  AND upper(token) = translate(d.move_name, 'abcdefghijklmnopqrstuvwxyz',
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
