SELECT ledger, id AS partner_id, name, upper(replace(name, 'ß', 'SS')) AS partner_name
FROM partners
