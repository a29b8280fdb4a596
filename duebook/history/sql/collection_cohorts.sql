WITH observed AS (
    SELECT *, last_day(cohort_month + INTERVAL (months_after) MONTH) AS month_end
    FROM (SELECT *, date_trunc('month', date)::DATE AS cohort_month,
                 unnest(range(13)) AS months_after
          FROM invoices)
)
SELECT ledger, cohort_month, months_after, sum(debit) AS invoiced,
       coalesce(sum(list_sum([p.amount FOR p IN payments IF p.day <= month_end])), 0) AS collected,
       collected::DOUBLE / invoiced::DOUBLE AS collected_share
FROM observed
WHERE month_end <= DATE '2024-06-30'
GROUP BY ledger, cohort_month, months_after
