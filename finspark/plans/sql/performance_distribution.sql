WITH pos AS (
  SELECT portfolio_id, symbol, sector, shares,
         shares * current_price AS position_value, shares * purchase_price AS cost_basis,
         shares * current_price - shares * purchase_price AS gain_loss,
         CASE WHEN shares * purchase_price <> 0
              THEN (shares * current_price - shares * purchase_price) / (shares * purchase_price) * 100 END AS gain_loss_pct
  FROM holdings
)
, g AS (SELECT portfolio_id, gain_loss_pct AS x, avg(gain_loss_pct) OVER (PARTITION BY portfolio_id) AS m
  FROM pos WHERE gain_loss_pct IS NOT NULL),
mom AS (SELECT portfolio_id, avg(x) AS mean_return, median(x) AS median_return, stddev_samp(x) AS std_return,
  min(x) AS min_return, max(x) AS max_return, avg((x - m) ^ 2) AS m2, avg((x - m) ^ 3) AS m3, avg((x - m) ^ 4) AS m4,
  count(*) FILTER (WHERE x > 0) AS positive_count, count(*) FILTER (WHERE x < 0) AS negative_count FROM g GROUP BY portfolio_id)
SELECT portfolio_id, round(mean_return, 2) AS mean_return, round(median_return, 2) AS median_return,
  round(std_return, 2) AS std_return, round(min_return, 2) AS min_return, round(max_return, 2) AS max_return,
  round(CASE WHEN m2 > 0 THEN m3 / m2 ^ 1.5 END, 2) AS skewness, round(CASE WHEN m2 > 0 THEN m4 / m2 ^ 2 - 3 END, 2) AS kurtosis,
  positive_count, negative_count FROM mom
