-- Each company record with the firm that tax numbers and names connect it to.
WITH RECURSIVE keyed AS (
    SELECT {'ledger': ledger, 'id': id} AS record,
           upper(regexp_replace(vat, '[^A-Za-z0-9]', '', 'g')) AS tax_key,
           trim(regexp_replace(upper(replace(name, 'ß', 'SS')), '[[:space:]]+', ' ', 'g'), ' ')
               AS name_key
    FROM partners WHERE is_company
), linked AS (
    SELECT a.record, b.record AS other FROM keyed AS a JOIN keyed AS b USING (tax_key)
    WHERE length(tax_key) >= 8
    UNION
    SELECT a.record, b.record FROM keyed AS a JOIN keyed AS b USING (name_key) WHERE name_key <> ''
), reached AS (
    SELECT record, record AS other FROM keyed
    UNION
    SELECT reached.record, linked.other FROM reached JOIN linked ON linked.record = reached.other
)
SELECT record.ledger AS ledger, record.id AS partner_id, min(other).ledger AS identity_ledger,
       min(other).id AS identity_partner_id, count(*) AS members,
       count(DISTINCT other.ledger) AS ledger_count
FROM reached
GROUP BY record
