WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, r AS (SELECT symbol, daily_return AS x, avg(daily_return) OVER (PARTITION BY symbol) AS m FROM returns WHERE daily_return IS NOT NULL)
SELECT symbol, count(*) AS n_returns, avg(x) AS mean, var_samp(x) AS variance, stddev_samp(x) AS sd,
  CASE WHEN avg((x - m) ^ 2) > 0 THEN avg((x - m) ^ 3) / avg((x - m) ^ 2) ^ 1.5 END AS skewness,
  CASE WHEN avg((x - m) ^ 2) > 0 THEN avg((x - m) ^ 4) / avg((x - m) ^ 2) ^ 2 - 3 END AS kurtosis
FROM r GROUP BY symbol
