SELECT txn_id, account_id, amount, type, date, 'BAD_TYPE' AS reject_reason
FROM ledger_entries WHERE type IS NULL OR lower(type) NOT IN ('credit', 'cr', 'debit', 'dr')
