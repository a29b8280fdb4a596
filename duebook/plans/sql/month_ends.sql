-- The 24 month ends up to the close, numbered from 0.
SELECT n, last_day(DATE '2022-07-01' + INTERVAL (n) MONTH) AS month_end FROM range(24) AS months(n)
