WITH postings AS (
    SELECT ledger, partner_id, credit_limit, date, sum(net_debit) AS movement
    FROM booked WHERE side = 'receivable' AND posted AND credit_limit > 0 GROUP BY ALL
), every_day AS (
    SELECT ledger, partner_id, credit_limit,
           min(date) + unnest(generate_series(0, DATE '2024-06-30' - min(date)))::INT AS date
    FROM postings GROUP BY ledger, partner_id, credit_limit
), above AS (
    SELECT *, sum(movement) OVER (PARTITION BY ledger, partner_id ORDER BY date) AS balance
    FROM every_day LEFT JOIN postings USING (ledger, partner_id, credit_limit, date)
    QUALIFY balance > credit_limit
)
SELECT ledger, partner_id, min(date) AS start_date, max(date) AS end_date, credit_limit,
       max(balance) AS peak_balance, max(date) = DATE '2024-06-30' AS ongoing
FROM (SELECT *, date - (row_number() OVER (PARTITION BY ledger, partner_id ORDER BY date))::INT
                 AS run
      FROM above)
GROUP BY ledger, partner_id, credit_limit, run
