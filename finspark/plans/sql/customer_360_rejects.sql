WITH kept AS (
  SELECT * FROM card_txns WHERE last_updated_ts > TIMESTAMP '2023-01-01 00:00:00'
), valid AS (
  SELECT * FROM kept WHERE txn_amount IS NOT NULL AND NOT isnan(txn_amount)
), fresh AS (
  SELECT customer_id, sum(txn_amount) AS total_txn, avg(txn_amount) AS avg_txn, max(txn_amount) AS max_txn,
         count(*) AS valid_txn_count, count(*) AS txn_count
  FROM valid GROUP BY customer_id
)
SELECT *, CASE WHEN txn_amount > 100000 OR isnan(txn_amount) THEN 'HIGH' ELSE 'NORMAL' END AS txn_flag,
  CAST(0 AS INTEGER) AS valid_txn FROM kept WHERE txn_amount IS NULL OR isnan(txn_amount)
