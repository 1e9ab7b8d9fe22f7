"""Structured Streaming versions of the customer totals and ledger balances."""
