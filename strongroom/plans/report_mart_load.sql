SELECT * FROM report WHERE legal_type || district || billing_mode IS NOT NULL
