WITH valid AS (
  SELECT * FROM card_txns WHERE txn_amount IS NOT NULL AND NOT isnan(txn_amount)
), usual AS (
  SELECT *, count(*) OVER w AS n, avg(txn_amount) OVER w AS usual_mean, stddev_samp(txn_amount) OVER w AS usual_sd FROM valid
  WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT customer_id, account_id, txn_date, txn_amount, usual_mean, usual_sd, (txn_amount - usual_mean) / usual_sd AS deviations
FROM usual WHERE n >= 10 AND usual_sd > 0 AND txn_amount > usual_mean + 3 * usual_sd
