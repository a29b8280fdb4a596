SELECT ledger, id AS partner_id, name FROM partners WHERE is_company
