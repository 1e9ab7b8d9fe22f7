SELECT account_id FROM bank_accounts WHERE coalesce(balance, 0) >= 10000
