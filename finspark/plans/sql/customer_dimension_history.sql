WITH valid AS (
  SELECT * FROM card_txns WHERE last_updated_ts > TIMESTAMP '2023-01-01 00:00:00' AND txn_amount IS NOT NULL AND NOT isnan(txn_amount)
), fresh AS (
  SELECT customer_id, sum(txn_amount) AS total_txn, avg(txn_amount) AS avg_txn, max(txn_amount) AS max_txn, count(*) AS n
  FROM valid GROUP BY customer_id
), changed AS (
  SELECT f.*, s.customer_id IS NOT NULL AS known FROM fresh f LEFT JOIN customer_snapshot s ON f.customer_id = s.customer_id
  WHERE s.customer_id IS NULL OR round_even(f.total_txn, 2) IS DISTINCT FROM round_even(s.total_txn, 2)
     OR round_even(f.max_txn, 2) IS DISTINCT FROM round_even(s.max_txn, 2)
     OR f.n IS DISTINCT FROM s.valid_txn_count OR f.n IS DISTINCT FROM s.txn_count
)
SELECT s.customer_id, s.total_txn, s.avg_txn, s.max_txn, s.valid_txn_count, s.txn_count, s.load_dt AS valid_from,
  CASE WHEN c.known THEN DATE '2025-01-01' END AS valid_to, CASE WHEN c.known THEN 0 ELSE 1 END AS is_current
FROM customer_snapshot s LEFT JOIN changed c ON s.customer_id = c.customer_id
UNION ALL
SELECT customer_id, total_txn, avg_txn, max_txn, n, n, DATE '2025-01-01', NULL, 1 FROM changed
