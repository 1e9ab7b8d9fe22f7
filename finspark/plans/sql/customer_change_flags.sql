WITH kept AS (
  SELECT * FROM card_txns WHERE last_updated_ts > TIMESTAMP '2023-01-01 00:00:00'
), valid AS (
  SELECT * FROM kept WHERE txn_amount IS NOT NULL AND NOT isnan(txn_amount)
), fresh AS (
  SELECT customer_id, sum(txn_amount) AS total_txn, avg(txn_amount) AS avg_txn, max(txn_amount) AS max_txn,
         count(*) AS valid_txn_count, count(*) AS txn_count
  FROM valid GROUP BY customer_id
)
SELECT f.customer_id,
  CASE WHEN s.customer_id IS NULL THEN 'DD_INSERT'
       WHEN round_even(f.total_txn, 2) IS NOT DISTINCT FROM round_even(s.total_txn, 2)
        AND round_even(f.max_txn, 2) IS NOT DISTINCT FROM round_even(s.max_txn, 2)
        AND f.valid_txn_count IS NOT DISTINCT FROM s.valid_txn_count
        AND f.txn_count IS NOT DISTINCT FROM s.txn_count THEN 'DD_REJECT' ELSE 'DD_UPDATE' END AS change_flag,
  f.total_txn, f.avg_txn, f.max_txn, f.valid_txn_count, f.txn_count
FROM fresh f LEFT JOIN customer_snapshot s ON f.customer_id = s.customer_id
