SELECT * EXCLUDE (applied) FROM payment_legs WHERE gross IS NOT NULL
