WITH kept AS (
  SELECT * FROM card_txns WHERE last_updated_ts > TIMESTAMP '2023-01-01 00:00:00'
), valid AS (
  SELECT * FROM kept WHERE txn_amount IS NOT NULL AND NOT isnan(txn_amount)
), fresh AS (
  SELECT customer_id, sum(txn_amount) AS total_txn, avg(txn_amount) AS avg_txn, max(txn_amount) AS max_txn,
         count(*) AS valid_txn_count, count(*) AS txn_count
  FROM valid GROUP BY customer_id
)
SELECT (SELECT count(*) FROM kept) AS rows_read, (SELECT count(*) FROM valid) AS rows_valid,
  (SELECT count(*) FROM kept) - (SELECT count(*) FROM valid) AS rows_rejected,
  (SELECT count(DISTINCT customer_id) FROM valid) AS customers_loaded,
  ((SELECT count(*) FROM kept) - (SELECT count(*) FROM valid)) * 100.0 / greatest((SELECT count(*) FROM kept), 1) AS rejection_rate_pct
