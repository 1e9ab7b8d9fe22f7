SELECT * FROM bank_accounts WHERE coalesce(balance, 0) >= 1000
