WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, a AS (SELECT symbol, avg(daily_return) AS m, stddev_samp(daily_return) AS s FROM returns WHERE daily_return IS NOT NULL GROUP BY symbol)
SELECT symbol, round(m, 4) AS mean_return, round(s, 4) AS sd_return, round(m + -1.6448536269514722 * s, 4) AS var_return,
  round(1000000 * abs(m + -1.6448536269514722 * s), 2) AS var_amount FROM a
