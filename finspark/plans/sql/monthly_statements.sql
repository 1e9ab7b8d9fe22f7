WITH ledger AS (
  SELECT account_id, lower(type) IN ('credit', 'cr') AS credit, CASE WHEN lower(type) IN ('credit', 'cr') THEN amount ELSE -amount END AS signed_amount,
         date_trunc('month', CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS month
  FROM ledger_entries WHERE lower(type) IN ('credit', 'cr', 'debit', 'dr') AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), dated AS (SELECT * FROM ledger WHERE month IS NOT NULL
), months AS (
  SELECT account_id, unnest(generate_series(min(month), (SELECT max(month) FROM dated), INTERVAL 1 MONTH)) AS month FROM dated GROUP BY account_id
), flows AS (
  SELECT m.account_id, CAST(m.month AS DATE) AS month, coalesce(sum(signed_amount) FILTER (credit), 0) AS credits,
         coalesce(sum(signed_amount) FILTER (NOT credit), 0) AS debits, count(d.month) AS txn_count
  FROM months m LEFT JOIN dated d ON m.account_id IS NOT DISTINCT FROM d.account_id AND m.month = d.month GROUP BY ALL
), balances AS (
  SELECT *, sum(credits + debits) OVER (PARTITION BY account_id ORDER BY month) AS closing FROM flows
)
SELECT account_id, month, round(coalesce(lag(closing) OVER (PARTITION BY account_id ORDER BY month), 0), 2) AS opening_balance,
  round(credits, 2) AS credits, round(debits, 2) AS debits, round(closing, 2) AS closing_balance, txn_count
FROM balances
