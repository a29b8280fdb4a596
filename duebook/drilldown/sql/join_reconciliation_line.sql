SELECT * EXCLUDE (gross) FROM payment_legs WHERE gross IS NULL
