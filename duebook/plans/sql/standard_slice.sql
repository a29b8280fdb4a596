-- The rows of the two filtered detail reports under the standard filters.
SELECT * FROM aged
WHERE filtered AND is_company AND in_currency = 1
  AND has_account AND account_id IN (1, 3)
  AND (kind = 'payment' OR depot_id IN (1, 2, 6))
  AND EXISTS (FROM partner_tags AS t
              WHERE t.ledger = aged.ledger AND t.partner_id = aged.partner_id
                AND t.category_id IN (1, 101, 102))
