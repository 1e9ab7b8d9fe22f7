WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, p AS (SELECT symbol, close AS a, lag(close) OVER (PARTITION BY symbol ORDER BY bar_date) AS f FROM series),
q AS (SELECT * FROM p WHERE f IS NOT NULL)
SELECT symbol, count(*) AS n_pairs, avg((a - f) ^ 2) AS mse, sqrt(avg((a - f) ^ 2)) AS rmse, avg(abs(a - f)) AS mae,
  CASE WHEN var_pop(a) > 0 THEN 1 - sum((a - f) ^ 2) / (var_pop(a) * count(*)) ELSE 0 END AS r2 FROM q GROUP BY symbol
