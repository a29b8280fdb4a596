WITH states AS (
    SELECT DISTINCT *, if(op = 'delete', 'deleted', concat(amount_residual, '|', date_maturity))
               AS state
    FROM line_changes
), beginnings AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY ledger, line_id ORDER BY change_id)
)
SELECT ledger, line_id, change_id AS from_change_id, lead(change_id) OVER line AS to_change_id,
       changed_at AS valid_from, lead(changed_at) OVER line AS valid_to, amount_residual,
       date_maturity
FROM beginnings
WINDOW line AS (PARTITION BY ledger, line_id ORDER BY change_id)
QUALIFY state <> 'deleted'
