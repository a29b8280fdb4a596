WITH summed AS (
    SELECT ledger, partner_id,
           sum(if(side = 'receivable' AND balance > 0, balance, 0)) AS gross,
           sum(if(side = 'receivable' AND balance > 0 AND coalesce(days > 90, true), balance, 0))
               AS aged,
           if(2 * aged > gross, gross - aged, 0) AS cross_aged,
           least(gross - aged - cross_aged,
                 sum(if(side = 'receivable' AND balance < 0, -balance, 0))
                 + greatest(sum(if(side = 'payable', balance, 0)), 0)) AS set_off
    FROM (SELECT ledger, partner_id, side, days, balance FROM report_rows WHERE NOT filtered)
    GROUP BY ledger, partner_id
    HAVING gross > 0
), limited AS (
    SELECT *, gross - aged - cross_aged - set_off AS rest,
           (sum((rest * 10000)::HUGEINT) OVER (PARTITION BY ledger) // 10)::DECIMAL(30, 0) * 0.0001
               AS most
    FROM summed
)
SELECT ledger, partner_id, gross, aged, cross_aged, set_off,
       greatest(rest - most, 0) AS concentration, least(rest, most) AS eligible
FROM limited
