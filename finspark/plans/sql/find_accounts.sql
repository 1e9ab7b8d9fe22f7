SELECT * FROM bank_accounts WHERE account_id IN (SELECT from_account FROM transfer_requests)
