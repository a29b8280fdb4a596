-- The rows of the four detail reports with every filter off.
SELECT * FROM aged WHERE is_company AND in_currency = 0
