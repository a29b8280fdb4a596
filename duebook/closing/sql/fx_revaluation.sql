WITH quotes AS (
    SELECT currency_id, rate_date, max(rate)::DOUBLE AS rate
    FROM currency_rates WHERE rate > 0 GROUP BY ALL
), abroad AS (
    SELECT l.*, c.currency_id AS home_id, DATE '2024-06-30' AS closed_on
    FROM booked AS l JOIN companies AS c ON c.ledger = l.ledger AND c.id = l.company_id
    WHERE posted AND side IS NOT NULL AND date <= closed_on AND abs(amount_residual) > 0.01
      AND l.currency_id <> c.currency_id
)
SELECT ledger, line_id, side, account_id, l.currency_id, amount_residual AS booked,
       if(c.rate + d.rate IS NULL, NULL, amount_residual::DOUBLE * b.rate / a.rate) AS deal_amount,
       deal_amount * c.rate / d.rate AS revalued
FROM abroad AS l
ASOF LEFT JOIN quotes AS a ON a.currency_id = l.currency_id AND date >= a.rate_date
ASOF LEFT JOIN quotes AS b ON b.currency_id = home_id AND date >= b.rate_date
ASOF LEFT JOIN quotes AS c ON c.currency_id = l.currency_id AND closed_on >= c.rate_date
ASOF LEFT JOIN quotes AS d ON d.currency_id = home_id AND closed_on >= d.rate_date
