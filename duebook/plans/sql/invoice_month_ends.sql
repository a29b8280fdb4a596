-- Every invoice line at every month end from its date on.
SELECT ledger, line_id, date, debit, n, month_end,
       debit - coalesce(list_sum([p.amount FOR p IN payments IF p.day <= month_end]), 0) AS unpaid,
       len([edge FOR edge IN [-1, 30, 60, 90, 120]
            IF month_end - coalesce(date_maturity, date) > edge]) AS bucket
FROM invoices JOIN month_ends ON date <= month_end
