WITH billed AS (
    SELECT ledger, line_id, partner_id, debit AS amount
    FROM booked WHERE side = 'receivable' AND posted AND move_type = 'out_invoice' AND debit > 0
), middles AS (
    SELECT ledger, partner_id, list(amount) AS amounts, (count(*) + 1) // 2 AS middle,
           list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM billed GROUP BY ledger, partner_id HAVING count(*) >= 10
), usual AS (
    SELECT ledger, partner_id, median_amount,
           list_sort([abs(one - median_amount) FOR one IN amounts])[middle] AS median_deviation
    FROM middles
)
SELECT ledger, line_id, partner_id, amount, median_amount, median_deviation
FROM billed JOIN usual USING (ledger, partner_id)
WHERE amount - median_amount > greatest(10 * median_deviation, median_amount)
