WITH ledger AS (
  SELECT txn_id, account_id, amount,
         CASE WHEN lower(type) IN ('credit', 'cr') THEN 'credit'
              WHEN lower(type) IN ('debit', 'dr') THEN 'debit' END AS txn_type,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS txn_date,
         CASE WHEN lower(type) IN ('credit', 'cr') THEN amount ELSE -amount END AS signed_amount
  FROM ledger_entries
  WHERE lower(type) IN ('credit', 'cr', 'debit', 'dr')
)
SELECT account_id, CAST(date_trunc('month', txn_date) AS DATE) AS month,
  sum(signed_amount) AS net_flow, count(*) AS txn_count FROM ledger GROUP BY ALL
