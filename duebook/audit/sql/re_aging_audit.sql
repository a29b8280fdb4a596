WITH versions AS (
    SELECT DISTINCT * FROM line_changes WHERE op <> 'delete' UNION ALL BY NAME SELECT * FROM lines
), paired AS (
    SELECT *, (changed_at AT TIME ZONE 'UTC')::DATE AS day,
           lag(versions) OVER (PARTITION BY ledger, line_id ORDER BY change_id NULLS FIRST) AS was
    FROM versions
)
SELECT change_id, p.ledger, line_id, partner_id, amount_residual AS amount,
       was.date_maturity AS old_due, date_maturity AS new_due,
       len([edge FOR edge IN [-1, 30, 60, 90, 120] IF day - was.date_maturity > edge]) AS old_bucket,
       if(date_maturity IS NULL, NULL,
          len([edge FOR edge IN [-1, 30, 60, 90, 120] IF day - date_maturity > edge])) AS new_bucket,
       row_number() OVER (PARTITION BY p.ledger, line_id ORDER BY change_id) AS times
FROM paired AS p
JOIN accounts AS a ON a.ledger = p.ledger AND a.id = was.account_id AND internal_type = 'receivable'
JOIN moves AS m ON m.ledger = p.ledger AND m.id = was.move_id AND state = 'posted'
WHERE was.date_maturity < day AND was.amount_residual > 0.01 AND amount_residual > 0.01
  AND coalesce(date_maturity > was.date_maturity, true)
