-- The receivable summary recomputed in full, before and after the changes.
WITH staged AS (
    SELECT l.*, a.internal_type = 'receivable' AS is_receivable,
           m.state = 'posted' AND m.move_type = 'out_invoice' AS is_invoice
    FROM (SELECT *, 'before' AS stage FROM move_lines
          UNION ALL BY NAME
          SELECT *, 'after' AS stage FROM changed_lines) AS l
    LEFT JOIN accounts AS a ON a.ledger = l.ledger AND a.id = l.account_id
    LEFT JOIN moves AS m ON m.ledger = l.ledger AND m.id = l.move_id
), applied AS (
    SELECT stage, r.ledger, credit_move_id AS id, sum(amount) AS amount
    FROM reconciliations AS r JOIN staged AS l ON l.ledger = r.ledger AND l.id = debit_move_id
    WHERE is_receivable AND debit <> 0
    GROUP BY ALL
), itemised AS (
    SELECT stage, ledger, partner_id, DATE '2024-06-30' - date AS days,
           coalesce(amount, 0) - coalesce(if(is_receivable, credit, 0), 0) AS balance
    FROM staged LEFT JOIN applied USING (stage, ledger, id)
    WHERE abs(balance) > 0.01
    UNION ALL
    SELECT stage, ledger, partner_id, DATE '2024-06-30' - date_maturity, amount_residual
    FROM staged WHERE is_receivable AND is_invoice AND amount_residual <> 0
), summaries AS (
    SELECT stage, ledger, partner_id,
           [sum(if(days < 0, balance, 0)),
            sum(if(days BETWEEN 0 AND 30, balance, 0)),
            sum(if(days BETWEEN 31 AND 60, balance, 0)),
            sum(if(days BETWEEN 61 AND 90, balance, 0)),
            sum(if(days BETWEEN 91 AND 120, balance, 0)),
            sum(if(days > 120, balance, 0)),
            sum(balance)] AS figures
    FROM itemised
    SEMI JOIN (SELECT ledger, id AS partner_id FROM partners WHERE is_company)
        USING (ledger, partner_id)
    GROUP BY stage, ledger, partner_id
)
SELECT ledger, partner_id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
            WHEN was = now THEN 'same' ELSE 'changed' END AS status,
       now[1] AS intv0, now[2] AS intv1, now[3] AS intv2, now[4] AS intv3, now[5] AS intv4,
       now[6] AS intv5, now[7] AS balance, was[7] AS old_balance
FROM (SELECT ledger, partner_id, figures AS was FROM summaries WHERE stage = 'before')
FULL JOIN (SELECT ledger, partner_id, figures AS now FROM summaries WHERE stage = 'after')
    USING (ledger, partner_id)
