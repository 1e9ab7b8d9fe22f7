WITH ledger AS (
  SELECT account_id,
         CASE WHEN lower(type) IN ('credit', 'cr') THEN 'credit' ELSE 'debit' END AS txn_type,
         CASE WHEN lower(type) IN ('credit', 'cr') THEN amount ELSE -amount END AS signed_amount
  FROM ledger_entries
  WHERE lower(type) IN ('credit', 'cr', 'debit', 'dr')
)
SELECT account_id,
       sum(signed_amount) FILTER (WHERE txn_type = 'credit') AS credit,
       sum(signed_amount) FILTER (WHERE txn_type = 'debit') AS debit
FROM ledger GROUP BY account_id
