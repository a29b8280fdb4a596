SELECT ledger, r.line_id AS receipt_line_id, partner_id, d.line_id AS debt_line_id,
       d.open_amount - r.open_amount AS difference,
       count(*) OVER (PARTITION BY ledger, r.line_id) AS candidates
FROM open_money AS r JOIN open_money AS d USING (ledger, partner_id)
WHERE r.is_receipt AND NOT d.is_receipt AND d.date <= r.date
  AND abs(difference) <= 0.02 * r.open_amount
QUALIFY row_number() OVER (PARTITION BY ledger, r.line_id
                           ORDER BY abs(difference), d.date, d.line_id) = 1
