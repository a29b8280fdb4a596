SELECT * FROM firms
