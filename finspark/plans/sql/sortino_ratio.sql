WITH series AS (
  SELECT DISTINCT symbol, bar_date, close FROM price_bars
  WHERE close IS NOT NULL AND symbol IS NOT NULL AND bar_date IS NOT NULL
), returns AS (
  SELECT symbol, bar_date, close,
         CASE WHEN lag(close) OVER w <> 0 THEN (close - lag(close) OVER w) / lag(close) OVER w END AS daily_return
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)
)
, a AS (SELECT symbol, avg(daily_return - 0.02 / 252) AS m,
  stddev_samp(daily_return - 0.02 / 252) FILTER (WHERE daily_return - 0.02 / 252 < 0) AS d FROM returns WHERE daily_return IS NOT NULL GROUP BY symbol)
SELECT symbol, CASE WHEN d > 0 THEN sqrt(252) * m / d ELSE 0 END AS sortino FROM a
