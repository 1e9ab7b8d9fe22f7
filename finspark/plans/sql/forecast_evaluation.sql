WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, p AS (SELECT symbol, bar_date, close AS a, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS f FROM series),
q AS (SELECT * FROM p WHERE f IS NOT NULL),
d AS (SELECT symbol, sign(a - lag(a) OVER w) AS da, sign(f - lag(f) OVER w) AS df FROM q WINDOW w AS (PARTITION BY symbol ORDER BY bar_date))
SELECT symbol, count(*) AS n_pairs, round(avg((a - f) ^ 2), 4) AS mse, round(sqrt(avg((a - f) ^ 2)), 4) AS rmse, round(avg(abs(a - f)), 4) AS mae,
  round(CASE WHEN var_pop(a) > 0 THEN 1 - sum((a - f) ^ 2) / (var_pop(a) * count(*)) ELSE 0 END, 4) AS r2,
  (SELECT round(avg(CASE WHEN d.da = d.df THEN 1.0 ELSE 0.0 END), 4) FROM d WHERE d.symbol = q.symbol AND d.da IS NOT NULL) AS directional_accuracy
FROM q GROUP BY symbol
