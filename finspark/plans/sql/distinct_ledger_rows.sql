SELECT DISTINCT * FROM ledger_entries
