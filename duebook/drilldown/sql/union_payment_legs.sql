SELECT * FROM payment_legs
